"""Toxic clauses by a weighted finite-state grammar.

A clause is read word by word. Small transducers know insults, threats, the
persons they aim at, negation and reported speech; they are composed into one,
whose weights add up to the clause's score: an insult counts more when it is aimed
at someone, a threat hardly counts unless a person follows, and both count less within
a negation or when somebody else is quoted. Which
words insult is learned from labelled texts, as word beginnings; the few words
that shape a clause are listed here. The clause scores of a text add up, and a
logistic curve turns the sum into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.labels import label_sample
from markbook.llm.quality import fit_logistic

# Labelled texts that word beginnings and the curve are learned from: about so many of each label.
FIT_ROWS_PER_LABEL = 10_000
# Lengths, in characters, of the word beginnings that are tried.
STEM_LENGTHS = range(3, 13)
# A word beginning counts as an insult if at least this share of the toxic texts
# has it, and that share is so many times the one among the other texts.
LEAST_SHARE = 0.01
LEAST_RATIO = 20.0
# Fewer toxic texts than this are no evidence, however few there are.
LEAST_TEXTS = 5
# So many toxic texts, and this share of them, must have the insult and none that
# outweighs it by so much.
LEAST_LEFT = 2
LEAST_SHARE_LEFT = 0.001
MUCH_HEAVIER = 1.5

# Beginnings of words that threaten, and words that shape a clause, in English, German, French and Spanish.
THREATS = "kill murder destroy strangl umbring umzubring töte vernicht tuer détrui matar destrui"
TARGETS = "you your yourself du dich dir dein ihr euch tu toi ton vous votre tú ti usted ustedes"
NEGATIONS = "not never no isn't aren't nicht nie kein keine ne pas jamais no nunca"
REPORTS = "said says called quoted wrote sagte nannte schrieb dit écrit appelé dijo llamó escribió"

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]+")

# Symbols that the words of a clause become.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, DENIED, QUOTED, AIMED = range(9)


@dataclass
class Transducer:
    """``steps[state][symbol]`` is the next state, the symbol written and a factor for
    the weight of the word read; every state may end a clause."""

    steps: list[list[tuple[int, int, float]]]

    def then(self, other: Transducer) -> Transducer:
        """The composition: what this one writes, the other one reads."""
        size = len(other.steps)
        steps = []
        for own in self.steps:
            for state in range(size):
                row = []
                for next_own, written, factor in own:
                    next_other, symbol, more = other.steps[state][written]
                    row.append((next_own * size + next_other, symbol, factor * more))
                steps.append(row)
        return Transducer(steps)


def _same(state: int) -> list[tuple[int, int, float]]:
    """Steps that stay in ``state`` and copy every symbol."""
    return [(state, symbol, 1.0) for symbol in range(9)]


def person_after(scope: int = 2, unaimed: float = 0.2, insulted: float = 0.5) -> Transducer:
    """Lets a person count who follows a threat or an insult within ``scope`` words, and no other person.

    A threat counts little by itself: what it means depends on whom it meets.
    """
    steps = []
    for state in range(2 * scope + 1):  # words left after a threat, then words left after an insult
        row = _same(0 if state in (0, 1, scope + 1) else state - 1)
        row[THREAT] = (scope, THREAT, unaimed)
        row[INSULT] = (2 * scope, INSULT, 1.0)
        row[TARGET] = (0, AIMED, insulted if state > scope else 1.0) if state else (0, TARGET, 0.0)
        steps.append(row)
    return Transducer(steps)


def negation(scope: int = 3, factor: float = 0.4) -> Transducer:
    """Marks insults and threats up to ``scope`` words after a negation as denied."""
    steps = [_same(max(0, left - 1)) for left in range(scope + 1)]
    for left, row in enumerate(steps):
        row[NEGATION] = (scope, NEGATION, 1.0)
        if left:
            row[INSULT] = row[THREAT] = row[AIMED] = (left - 1, DENIED, factor)
    return Transducer(steps)


def reported_speech(factor: float = 0.6) -> Transducer:
    """Marks what follows a verb of saying as quoted, to the end of the clause."""
    steps = [_same(0), _same(1)]
    steps[0][REPORT] = (1, REPORT, 1.0)
    for symbol in (INSULT, THREAT, AIMED):
        steps[1][symbol] = (1, QUOTED, factor)
    return Transducer(steps)


def aim(factor: float = 1.5) -> Transducer:
    """Raises insults and threats in a clause that has named a person before."""
    steps = [_same(0), _same(1)]
    steps[0][TARGET] = (1, TARGET, 1.0)
    steps[0][AIMED] = (1, AIMED, 1.0)
    for symbol in (INSULT, THREAT, DENIED, QUOTED, AIMED):
        steps[1][symbol] = (1, symbol, factor)
    return Transducer(steps)


GRAMMAR = person_after().then(negation()).then(reported_speech()).then(aim())


class Lexicon:
    """Weights and symbols of words, and a search for texts that need the grammar at all."""

    def __init__(self, insults: dict[str, float], threat_weight: float = 3.0):
        self.insults = insults
        self.lengths = sorted({len(stem) for stem in insults})
        self.symbols = {
            word: symbol
            for symbol, words in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS))
            for word in words.split()
        }
        self.threats, self.threat_weight = tuple(THREATS.split()), threat_weight
        self.search = ahocorasick.Automaton()
        for word in [*insults, *THREATS.split()]:
            self.search.add_word(word, len(word))
        self.search.make_automaton()

    def read(self, word: str) -> tuple[int, float]:
        """Symbol and weight of a lower-case word."""
        weight = max((self.insults.get(word[:n], 0.0) for n in self.lengths), default=0.0)
        if weight:
            return INSULT, weight
        symbol = THREAT if word.startswith(self.threats) else self.symbols.get(word, OTHER)
        return symbol, self.threat_weight if symbol in (THREAT, TARGET) else 0.0

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Clauses with an insult or a threat, and their scores."""
        text = text.lower()
        hits = [
            end - length + 1 for end, length in self.search.iter(text) if end < length or not text[end - length].isalnum()
        ]
        if not hits:
            return
        ends = [m.end() for m in _CLAUSE_END.finditer(text)] + [len(text)]
        for i in sorted(set(np.searchsorted(ends, hits, "right").tolist())):
            clause = text[ends[i - 1] if i else 0 : ends[i]]
            state, score = 0, 0.0
            for word in _WORD.findall(clause):
                symbol, weight = self.read(word)
                state, _, factor = GRAMMAR.steps[state][symbol]
                score += weight * factor
            if score:
                yield clause, score

    def score(self, text: str | None) -> float:
        """Dampened sum of the clause scores of a text."""
        return math.log1p(sum(score for _, score in self.clauses(text or "")))


@dataclass
class Model:
    """The learned lexicon, and the curve from clause scores to probabilities."""

    insults: dict[str, float]
    slope: float
    offset: float

    def probability(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is toxic."""

        @F.arrow_udf("double")
        def of_texts(texts: pa.Array) -> pa.Array:
            lexicon = Lexicon(self.insults)
            scores = np.array([lexicon.score(text.as_py()) for text in texts], float)
            return pa.array(1 / (1 + np.exp(-np.clip(scores * self.slope + self.offset, -500, 500))))

        return of_texts(text)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per partition the number of toxic and of other texts that have each word beginning."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(*(column.to_pylist() for column in batch.columns)):
            words = set(_WORD.findall((text or "").lower()))
            counts[label].update({word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n})
    stems = list(counts[1])  # what no toxic text has is no insult
    yield from pa.table(
        {"stem": pa.array(stems, pa.string()), "toxic": pa.array([counts[1][s] for s in stems], pa.int64()),
         "other": pa.array([counts[0][s] for s in stems], pa.int64())}
    ).to_batches()


def explaining_stems(stems: list[str], weights: np.ndarray, texts: list[np.ndarray]) -> dict[str, float]:
    """The few word beginnings that explain the toxic texts, and their weights.

    ``texts`` has the numbers of the stems in each toxic text. Stems are taken from the
    heaviest to the lightest, the longest first of equal ones. One is taken if enough
    texts have it that no much heavier one explains, nor one taken that begins alike.
    So a word that only accompanies insults, as in copies of one text, is none itself.
    """
    row = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
    stem = np.concatenate([*texts, np.array([], np.int64)]).astype(np.int64)
    rows_of = np.split(row[np.argsort(stem, kind="stable")], np.cumsum(np.bincount(stem, minlength=len(stems)))[:-1])
    explained = np.zeros(len(texts))  # weight of the heaviest insult taken
    chosen: dict[str, int] = {}
    for i in sorted(range(len(stems)), key=lambda i: (-weights[i], -len(stems[i]), stems[i])):
        alike = [rows_of[j] for taken, j in chosen.items() if taken.startswith(stems[i]) or stems[i].startswith(taken)]
        new = rows_of[i][explained[rows_of[i]] < weights[i] + MUCH_HEAVIER]
        new = np.setdiff1d(new, np.concatenate([*alike, new[:0]]))
        if len(new) >= max(LEAST_LEFT, LEAST_SHARE_LEFT * len(texts)):
            chosen[stems[i]] = i
            explained[rows_of[i]] = np.maximum(explained[rows_of[i]], weights[i])
    return {taken: float(weights[i]) for taken, i in chosen.items()}


def fit(labelled: DataFrame, text: str = "text", label: str = "label", row_id: str = "doc_id") -> Model:
    """Learn insults and the curve from texts with a ``label`` of 1 (toxic) or 0; other rows are ignored.

    Uses a sample of about ``FIT_ROWS_PER_LABEL`` texts of each label, chosen by a
    hash of ``row_id``. Unless there are texts of both labels, no insults are
    known and every text gets the share of toxic ones, or 0.5 without any.
    """
    labelled = labelled.select(
        F.col(row_id).alias("id"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")
    ).where("label in (0, 1)")
    counts = {0: 0, 1: 0} | {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    prior = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts[0] or not counts[1]:
        return Model({}, 0.0, prior)
    sample = label_sample(labelled, counts, FIT_ROWS_PER_LABEL)
    toxic, other = (min(counts[value], FIT_ROWS_PER_LABEL) for value in (1, 0))
    stems = (
        sample.select("text", "label").mapInArrow(_count_stems, "stem string, toxic long, other long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .withColumn("ratio", (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("other") + 0.5) / (other + 1)))
        .where((F.col("toxic") >= max(LEAST_TEXTS, LEAST_SHARE * toxic)) & (F.col("ratio") >= LEAST_RATIO))
    )
    found = dict(sorted((row["stem"], math.log(row["ratio"])) for row in stems.collect()))
    numbers = {stem: i for i, stem in enumerate(found)}

    @F.arrow_udf("array<int>")
    def stems_of(texts: pa.Array) -> pa.Array:
        begun = [{w[:n] for w in _WORD.findall((t or "").lower()) for n in STEM_LENGTHS} for t in texts.to_pylist()]
        return pa.array([[numbers[stem] for stem in own & numbers.keys()] for own in begun], pa.list_(pa.int32()))

    texts = sample.where("label = 1").select(stems_of("text").alias("stems")).toPandas()["stems"]
    model = Model(explaining_stems(list(found), np.array(list(found.values())), list(texts)), 1.0, 0.0)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        lexicon = Lexicon(model.insults)
        return pa.array([lexicon.score(text.as_py()) for text in texts], pa.float64())

    rows = sample.select("label", scored("text").alias("score")).toPandas()
    slope, offset = fit_logistic(rows["score"].to_numpy(), rows["label"].to_numpy() == 1)
    sampled = math.log(((rows["label"] == 1).sum() + 1) / ((rows["label"] == 0).sum() + 1))
    return Model(model.insults, slope, offset + prior - sampled)
