"""Text quality classifier: a linear support vector machine over n-gram indicators
scaled by their naive Bayes log-count ratios.

The n-grams are runs of three characters (UTF-8 bytes, white space and digits
folded), and pairs of equal neighbours: a word or a line that repeats the one
before it. Each indicator is scaled by how much more often good texts have the
n-gram than poor ones, and a hinge-loss model is fitted to the scaled indicators
by dual coordinate descent. A logistic curve turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from markbook.llm.labels import label_sample
from markbook.llm.words import SPACED, fold_table, mixed, text_slices, words_of

FEATURE_BITS = 18
# Labelled texts that the linear model is fitted to: about so many of each label.
# The log-count ratios are counted over all labelled texts.
FIT_ROWS_PER_LABEL = 3000
EPOCHS = 20
COST = 1.0

_LINES = fold_table(b"\n")
# Pairs of equal neighbours take the last places of the feature space.
_REPEATS = (SPACED, _LINES)
_CHARACTERS = np.arange(256, dtype=np.uint64)
_CHARACTERS[list(b" \t\n\r\x0b\x0c")] = ord(" ")
_CHARACTERS[list(b"123456789")] = ord("0")


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the column the distinct (text, n-gram) pairs, in order: the
    bounds of each text, and the n-gram numbers."""
    size = 1 << FEATURE_BITS
    for _, data, bounds in text_slices(texts):
        folded = _CHARACTERS[data]
        runs = folded[2:] | folded[1:-1] << np.uint64(8) | folded[:-2] << np.uint64(16)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        whole = row[2:] == row[:-2]
        number = (mixed(runs[whole]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        pairs = [row[2:][whole] * size + np.minimum(number, size - len(_REPEATS) - 1)]
        for i, table in enumerate(_REPEATS):
            units = words_of(data, bounds, table)
            same = (units.hash[1:] == units.hash[:-1]) & (units.row[1:] == units.row[:-1])
            pairs.append(units.row[1:][same] * size + size - 1 - i)
        pairs = np.unique(np.concatenate(pairs))
        yield np.searchsorted(pairs, np.arange(len(bounds)) * size), pairs % size


def _margins(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted sums of each text's indicators, for unit-length indicator vectors."""
    margins = [np.zeros(0)]
    for bounds, numbers in features(column):
        sums = np.r_[0, np.cumsum(weights[numbers])]
        margins.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(1, np.diff(bounds))))
    return np.concatenate(margins)


def _count(text: str, label: str):
    """Per partition the number of good and of poor texts with each n-gram; n-gram -1: all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (1 << FEATURE_BITS) + 1), np.int64)
        for batch in batches:
            labels, row = batch.column(label).to_numpy(), 0
            for bounds, numbers in features(batch.column(text)):
                own = labels[row : row + len(bounds) - 1]
                row += len(own)
                for value in (0, 1):
                    counts[value, :-1] += np.bincount(
                        numbers[np.repeat(own == value, np.diff(bounds))], minlength=1 << FEATURE_BITS
                    )
                    counts[value, -1] += (own == value).sum()
        some = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(counts[1, some]), pa.array(counts[0, some])], ["number", "good", "poor"]
        )

    return run


def log_count_ratios(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """Log ratio of an n-gram's share of the good texts' n-grams to its share of the poor texts'."""
    good, poor = good + 1.0, poor + 1.0
    return np.log(good / good.sum()) - np.log(poor / poor.sum())


def fit_hinge_loss(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray,
                   cost: float = COST, epochs: int = EPOCHS, seed: int = 0) -> np.ndarray:
    """Weights of a linear model with squared weights and hinge loss, by dual coordinate descent.

    ``rows`` hold the n-gram numbers of each text, ``labels`` are 1 or -1,
    ``scale`` has the value of each indicator and ``cost`` the weight of the loss.
    The last weight belongs to a constant.
    """
    weights, dual = np.zeros(len(scale) + 1), np.zeros(len(rows))
    values = [np.r_[scale[r] / np.sqrt(max(1, len(r))), 1.0] for r in rows]
    places = [np.r_[r, len(scale)] for r in rows]
    squares = [v @ v for v in values]
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            slope = labels[i] * (weights[places[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope / squares[i], 0.0), cost)
            if new != dual[i]:
                weights[places[i]] += (new - dual[i]) * labels[i] * values[i]
                dual[i] = new
    return weights


def fit_logistic(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by damped Newton steps."""
    x, at = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    # labels drawn a little together, so that separable margins have a finite slope
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (target - p)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(at[0]), float(at[1])


@dataclass
class Model:
    """Weights of the n-grams, and the curve from margins to probabilities."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is good."""
        @F.arrow_udf("double")
        def of_texts(texts: pa.Array) -> pa.Array:
            margins = _margins(texts, self.weights) * self.slope + self.offset
            return pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

        return of_texts(text)


@F.arrow_udf(ArrayType(IntegerType()))
def _indicators(texts: pa.Array) -> pa.Array:
    """The numbers of the n-grams that each text has."""
    rows = [own for bounds, numbers in features(texts) for own in np.split(numbers.astype(np.int32), bounds[1:-1])]
    return pa.array(rows[: len(texts)], pa.list_(pa.int32()))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", row_id: str = "doc_id") -> Model:
    """Fit the model to texts with a ``label`` of 1 (good) or 0 (poor); rows with another are ignored.

    The ratios use every labelled text. The linear model uses a sample of about
    ``FIT_ROWS_PER_LABEL`` texts of each label, chosen by a hash of ``row_id``; a
    quarter of it is kept back to fit the curve. Unless there are texts of both
    labels, every text gets the share of good ones, or 0.5 without any. Null, empty and
    very short texts have no n-grams; they are learned from and scored like others.
    """
    labelled = labelled.select(
        F.col(row_id).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")
    ).where("label in (0, 1)")
    size = 1 << FEATURE_BITS
    good, poor = np.zeros(size + 1), np.zeros(size + 1)
    counted = labelled.select("text", "label").mapInArrow(_count("text", "label"), "number long, good long, poor long")
    for number, n_good, n_poor in counted.groupBy("number").agg(F.sum("good"), F.sum("poor")).collect():
        good[number], poor[number] = n_good, n_poor
    prior = float(np.log((good[-1] + 1) / (poor[-1] + 1)))
    if not good[-1] or not poor[-1]:
        return Model(np.zeros(size), 0.0, prior)
    scale = log_count_ratios(good[:-1], poor[:-1])
    sample = label_sample(labelled, {1: good[-1], 0: poor[-1]}, FIT_ROWS_PER_LABEL)
    sample = sample.select("id", "label", _indicators("text").alias("numbers")).toPandas().sort_values(["id", "label"])
    rows, labels = [np.asarray(numbers, np.int64) for numbers in sample["numbers"]], sample["label"].to_numpy()
    held = np.arange(len(rows)) % 4 == 3
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held[:] = False
    weights = fit_hinge_loss([r for r, h in zip(rows, held) if not h], labels[~held] * 2 - 1, scale)
    margins = np.array([weights[r] @ scale[r] / np.sqrt(max(1, len(r))) for r in rows])
    if held.any():
        margins, labels = margins[held], labels[held]
    slope, offset = fit_logistic(margins, labels == 1)
    # the curve knows the sample's share of good texts; put that of all texts in its place
    sampled = float(np.log(((labels == 1).sum() + 1) / ((labels == 0).sum() + 1)))
    return Model(weights[:-1] * scale, slope, offset + prior - sampled)
