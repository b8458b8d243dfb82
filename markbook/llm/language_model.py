"""An interpolated modified Kneser-Ney model of n-grams, and its score of texts.

Spark counts the words, then the n-grams of the highest order. Each lower order
counts before how many different words its n-grams stand, which follows from the
order above, so texts are read twice whatever the order is.

The model lies in the shared folder, in parts that hold a range of hashes each: a
word's number is its place among the sorted hashes of all words, and an n-gram is the
hash of its words' numbers. Workers map the sorted arrays into memory, so the model is
never gathered anywhere, and all workers of a machine share what they read of it.

The end of a text counts as a word. Ends are also what the first words of a text follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.arrays import map_arrays, write_arrays
from markbook.llm.words import SPACED, mixed, text_slices, words_of
from markbook.sources.fs import fresh_dir

END = np.uint64(0xE0F)
# The number of words that the model does not know.
UNKNOWN = (1 << 32) - 1
# Words that a task holds before it counts them and passes the counts on.
HELD_WORDS = 1 << 22
# Words of text for each part of the n-grams, at most; a part is merged in one task.
PART_WORDS = 1 << 24
# The added count of every word, and of one unknown word, in the plain word model.
ADDED = 0.1

_BLOCKS = "part int, size int, grams binary, counts binary"


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of the column the hashes of all words, an end after each text, and the places of the ends."""
    for _, data, bounds in text_slices(texts):
        words = words_of(data, bounds, SPACED)
        after = np.searchsorted(words.row, np.arange(len(bounds) - 1), "right")
        yield np.insert(words.hash, after, END), after + np.arange(len(after))


def _grams(numbers: np.ndarray, ends: np.ndarray, end: int, order: int) -> np.ndarray:
    """For every word, in columns, the words before it and itself; before a text there are only ends."""
    place = np.arange(len(numbers))
    start = np.repeat(np.r_[0, ends[:-1] + 1], np.diff(ends, prepend=-1))
    back = [place - n for n in range(order - 1, -1, -1)]
    return np.stack([np.where(at >= start, numbers[np.maximum(at, 0)], end) for at in back]).astype(np.uint32)


def _keys(grams: np.ndarray) -> np.ndarray:
    """64-bit hashes of n-grams."""
    keys = np.full(grams.shape[1], len(grams), np.uint64)
    for numbers in grams:
        keys = mixed((keys << np.uint64(32) | keys >> np.uint64(32)) ^ numbers)
    return keys


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds a hash: equal ranges of hashes, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _gram_part(grams: np.ndarray, parts: int) -> np.ndarray:
    """N-grams lie with all others that begin alike; these differ in one word, so they are no more than there are words."""
    return _part_of(_keys(grams[:-1] if len(grams) > 1 else grams), parts)


def _by_part(part: np.ndarray, parts: int) -> np.ndarray:
    """The order that brings what belongs to one part together, else unchanged; small types sort fast."""
    return np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")


def _summed(keys: np.ndarray, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, a place of each, and the sums of their amounts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    sums = [np.add.reduceat(a[order], starts) if len(keys) else a for a in amounts]
    return keys[starts], order[starts], *sums


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, all first bytes first, since the high bytes of numbers are much alike."""
    return pa.compress(np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, kind: str, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    data = np.frombuffer(pa.decompress(packed.as_buffer(), size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(data.reshape(width, size).T).view(kind).ravel()


def _blocks(grams: np.ndarray, counts: np.ndarray, part: np.ndarray) -> pa.Table:
    """Rows that carry n-grams and their counts to their parts."""
    order = np.argsort(grams[0]) if len(grams) else np.arange(0)
    order = order[_by_part(part[order], int(part.max(initial=0)))]
    grams, counts, part = grams[:, order], counts[order].astype(np.uint32), part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    spans = list(zip(starts, np.r_[starts[1:], len(part)]))
    return pa.table(
        {"part": pa.array(part[starts], pa.int32()), "size": pa.array([b - a for a, b in spans], pa.int32()),
         "grams": pa.array([_packed(grams[:, a:b]) for a, b in spans], pa.binary()),
         "counts": pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary())}
    )


def _merged(blocks: pa.Table, kind: str, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a part's blocks, in columns, and their counts."""
    rows = [(size.as_py(), *packed) for size, *packed in zip(*(blocks.column(c) for c in ("size", "grams", "counts")))]
    grams = np.concatenate([_unpacked(g, kind, size * order).reshape(order, size) for size, g, _ in rows], axis=1)
    return grams, np.concatenate([_unpacked(c, "<u4", size) for size, _, c in rows]).astype(np.int64)


def _counted(grams_of: Callable[[pa.Array], Iterator[np.ndarray]], keys_of: Callable, part_of: Callable):
    """Count n-grams over a partition, and pass the counts on to their parts."""

    def blocks(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        grams = np.concatenate(held, axis=1)
        _, place, counts = _summed(keys_of(grams), np.ones(grams.shape[1], np.int64))
        yield from _blocks(grams[:, place], counts, part_of(grams[:, place])).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for grams in grams_of(batch.column(0)):
                held.append(grams)
                size += grams.shape[1]
                if size >= HELD_WORDS:
                    yield from blocks(held)
                    held, size = [], 0
        if size:
            yield from blocks(held)

    return run


def _small(name: str, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays for counts that are mostly small: a byte each, and the few large ones with their places."""
    large = np.flatnonzero(counts >= 255)
    return {name: np.minimum(counts, 255).astype(np.uint8), f"{name}_at": large, f"{name}_large": counts[large]}


def _hash_arrays(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays for sorted hashes. The first bits choose a bucket of about 12 hashes, of which the next 32 bits are kept.

    So a search takes an unknown n-gram for a known one about once in 400 million times, however many there are.
    """
    bits = max(1, (len(keys) >> 4).bit_length())
    buckets = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    return {"buckets": buckets.astype(np.uint32), "rest": (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)}


def _find(arrays: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Places of hashes in the arrays, or -1."""
    buckets, rest = arrays["buckets"], arrays["rest"]
    bits = (len(buckets) - 1).bit_length() - 1
    bucket, wanted = (keys >> np.uint64(64 - bits)).astype(np.int64), (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    low, end = buckets[bucket].astype(np.int64), buckets[bucket + 1].astype(np.int64)
    high = end
    while (low < high).any():
        middle = (low + high) >> 1
        less = (low < high) & (rest[np.minimum(middle, len(rest) - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    there = (low < end) & (rest[np.minimum(low, len(rest) - 1)] == wanted)
    return np.where(there, low, -1)


def _classes(counts: np.ndarray) -> np.ndarray:
    """For each count whether it is 1, 2, or more, in columns."""
    return np.stack([counts == 1, counts == 2, counts > 2]).astype(np.int64)


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many counts are 1 to 4.

    Where a text is too small to have such counts, half of what the formula
    would allow at most is taken off.
    """
    share = ones / (ones + 2 * twos) if ones and twos else 0.5
    ratios = ((1, twos, ones), (2, threes, twos), (3, fours, threes))
    off = [n - (n + 1) * share * more / less if less and more else n / 2 for n, more, less in ratios]
    return np.array([0.0, *(min(max(o, 0.05), n) for n, o in enumerate(off, 1))])


@dataclass
class Model:
    """Where the arrays lie, and the few numbers that belong to the whole model."""

    folder: str
    order: int
    first_number: np.ndarray  # of the words of each part, and the number of words at the end
    tokens: int = 0
    parts: int = 1  # of the n-grams
    discounts: dict[int, np.ndarray] = field(default_factory=dict)  # by order
    pairs: int = 0  # sum of the lowest order's counts
    unseen: float = 1.0  # what discounts leave over of them

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of words by their hashes, which are distinct and in order."""
        numbers, counts = np.full(len(hashes), UNKNOWN), np.zeros(len(hashes), np.int64)
        bounds = np.searchsorted(_part_of(hashes, len(self.first_number) - 1), np.arange(len(self.first_number)))
        for i in np.flatnonzero(np.diff(bounds)):
            arrays, own = map_arrays(f"{self.folder}/words-{i}"), np.arange(bounds[i], bounds[i + 1])
            if arrays:
                at = np.minimum(np.searchsorted(arrays["hashes"], hashes[own]), len(arrays["hashes"]) - 1)
                known = arrays["hashes"][at] == hashes[own]
                numbers[own[known]] = self.first_number[i] + at[known]
                counts[own[known]] = arrays["counts"][at[known]]
        return numbers, counts

    def counts(self, table: str, keys: np.ndarray, part: np.ndarray, names: list[str]) -> np.ndarray:
        """Named counts of n-grams in a table, in columns; zero for unknown ones."""
        found = np.zeros((len(names), len(keys)), np.int64)
        order = _by_part(part, self.parts)
        bounds = np.searchsorted(part[order], np.arange(self.parts + 1))
        for i in np.flatnonzero(np.diff(bounds)):
            arrays, own = map_arrays(f"{self.folder}/{table}-{i}"), order[bounds[i] : bounds[i + 1]]
            if not arrays or not len(arrays["rest"]):
                continue
            at = _find(arrays, keys[own])
            own, at = own[at >= 0], at[at >= 0]
            for row, name in zip(found, names):
                values = arrays[name][at].astype(np.int64)
                large = values == 255
                values[large] = arrays[f"{name}_large"][np.searchsorted(arrays[f"{name}_at"], at[large])]
                row[own] = values
        return found


def _store_words(folder: str):
    """Write the hashes and counts of a part of the words; returns how many there are, and the sum."""

    def run(blocks: pa.Table) -> pa.Table:
        part = blocks.column("part")[0].as_py()
        hashes, counts = _merged(blocks, "<u8", 1)
        hashes, _, counts = _summed(hashes[0], counts)
        write_arrays(f"{folder}/words-{part}", hashes=hashes, counts=counts.astype(np.min_scalar_type(counts.max())))
        return pa.table({"part": [part], "size": [len(hashes)], "total": [int(counts.sum())]})

    return run


def _store_grams(model: Model, order: int, end: int):
    """Write a part of the n-grams of one order, and what follows each beginning of theirs.

    Returns the n-grams without their first words, each counted once for every first word.
    A beginning that occurs once is left out: it is known from the order below.
    """

    def run(blocks: pa.Table) -> pa.Table:
        part = blocks.column("part")[0].as_py()
        grams, counts = _merged(blocks, "<u4", order)
        keys, place, counts = _summed(_keys(grams), counts)
        grams, few = grams[:, place], np.bincount(np.minimum(counts, 5), minlength=6)[1:]
        write_arrays(f"{model.folder}/grams{order}-{part}", **_hash_arrays(keys), **_small("count", counts))
        write_arrays(f"{model.folder}/summary{order}-{part}", few=few, total=counts.sum(keepdims=True))
        if order == 1:
            return _blocks(grams[:, :0], counts[:0], place[:0])
        keys, place, total, *classes = _summed(_keys(grams[:-1]), counts, *_classes(counts))
        kept = (total > 1) | (grams[-2, place] == end)
        columns = [_small(name, values[kept]) for name, values in zip(_FOLLOWING, (total, *classes))]
        write_arrays(f"{model.folder}/before{order}-{part}", **_hash_arrays(keys[kept]), **{k: v for c in columns for k, v in c.items()})
        _, place, different = _summed(_keys(grams[1:]), np.ones(len(counts), np.int64))
        return _blocks(grams[1:, place], different, _gram_part(grams[1:, place], model.parts))

    return run


# Of what follows a beginning: the sum of the counts, and how many are 1, 2, and more.
_FOLLOWING = ["total", "ones", "twos", "more"]


def _summaries(model: Model):
    """Read how many n-grams of each order have counts of 1 to 4 and more, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch.column(0).to_pylist()):
            for order in range(1, model.order + 1):
                if found := map_arrays(f"{model.folder}/summary{order}-{part}"):
                    values = [*found["few"].tolist(), int(found["total"][0])]
                    yield pa.RecordBatch.from_pydict({"gram": [order], **{f"n{i}": [v] for i, v in enumerate(values, 1)}})

    return run


def train(texts: DataFrame, text: str = "text", order: int = 3) -> Model:
    """Count the n-grams of all ``texts``, of up to ``order`` words, into a new model in the shared folder.

    Words are separated by ASCII white space, ASCII letters lower-cased. A null
    text counts as empty: it has its end alone. Without any text every word is unknown.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark, texts = texts.sparkSession, texts.select(text)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_dir(spark, "language_model")

    hashes_of = lambda column: (hashes[None, :] for hashes, _ in _words(column))
    counted = texts.mapInArrow(_counted(hashes_of, lambda g: g[0], lambda g: _part_of(g[0], parts)), _BLOCKS)
    stored = counted.groupBy("part").applyInArrow(_store_words(folder), "part long, size long, total long").collect()
    sizes = np.zeros(parts, np.int64)
    for row in stored:
        sizes[row["part"]] = row["size"]
    model = Model(folder, order, np.r_[0, np.cumsum(sizes)], sum(row["total"] for row in stored))
    if model.first_number[-1] >= UNKNOWN:
        raise ValueError("word numbers have 32 bits; train on fewer different words")
    if not model.tokens:
        return model
    model.parts = max(parts, -(-model.tokens // PART_WORDS))
    end = int(model.words(np.array([END]))[0][0])

    def grams_of(column: pa.Array) -> Iterator[np.ndarray]:
        for hashes, ends in _words(column):
            distinct, place = np.unique(hashes, return_inverse=True)
            yield _grams(model.words(distinct)[0][place], ends, end, order)

    grams = texts.mapInArrow(_counted(grams_of, _keys, lambda g: _gram_part(g, model.parts)), _BLOCKS)
    for n in range(order, 0, -1):
        grams = grams.groupBy("part").applyInArrow(_store_grams(model, n, end), _BLOCKS)
    grams.collect()  # the last order returns no rows

    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(1, 7)]
    found = spark.range(model.parts).mapInArrow(_summaries(model), "gram long, " + ", ".join(f"n{i} long" for i in range(1, 7)))
    for n, ones, twos, threes, fours, more, total in found.groupBy("gram").agg(*sums).collect():
        model.discounts[n] = discounts(ones, twos, threes, fours)
        if n == 1:
            model.pairs = total
            model.unseen = float(model.discounts[1][1:] @ [ones, twos, threes + fours + more]) / total
    return model


def _chances_alone(model: Model, numbers: np.ndarray) -> np.ndarray:
    """The probability of each word wherever it stands."""
    words = numbers[None, :].astype(np.uint32)
    (count,) = model.counts("grams1", _keys(words), _gram_part(words, model.parts), ["count"])
    off = model.discounts.get(1, np.zeros(4))
    return (count - off[np.minimum(count, 3)]) / max(1, model.pairs) + model.unseen / (model.first_number[-1] + 1)


def _chances(model: Model, grams: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The probability of the last word of each n-gram after the others; ``chance`` is that of the word alone."""
    for order in range(2, model.order + 1 if model.tokens else 0):
        own, before, off = grams[-order:], grams[-order:-1], model.discounts[order]
        keys, part = _keys(before), _gram_part(own, model.parts)
        total, *classes = model.counts(f"before{order}", keys, part, _FOLLOWING)
        (count,) = model.counts(f"grams{order}", _keys(own), part, ["count"])
        rare = np.flatnonzero(total == 0)
        (seen,) = model.counts(f"grams{order - 1}", keys[rare], _gram_part(before[:, rare], model.parts), ["count"])
        total[rare] = classes[0][rare] = seen > 0
        mixture = (count - off[np.minimum(count, 3)] + off[1:] @ np.stack(classes) * chance) / np.maximum(total, 1)
        chance = np.where(total > 0, mixture, chance)
    return chance


def _scores(model: Model, texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    """For slices of the column, by text: words, known words, and both models' log10 probabilities."""
    for hashes, ends in _words(texts):
        distinct, place = np.unique(np.r_[END, hashes], return_inverse=True)
        numbers, counts = model.words(distinct)
        base = np.log10((counts + ADDED) / (model.tokens + ADDED * (model.first_number[-1] + 1)))
        grams = _grams(numbers[place[1:]], ends, numbers[place[0]], model.order)
        _, first, back = np.unique(_keys(grams), return_index=True, return_inverse=True)
        alone = _chances_alone(model, numbers)[place[1:]]
        chance = np.log10(_chances(model, grams[:, first], alone[first]))[back]

        starts = np.r_[0, ends[:-1] + 1]
        yield {
            "n_tokens": ends + 1 - starts,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64)[place[1:]], starts),
            "base_score": np.add.reduceat(base[place[1:]], starts),
            "score": np.add.reduceat(chance, starts),
        }


def scores(model: Model, text: Column) -> Column:
    """A struct for each text: ``n_tokens`` (words and the end), ``n_known`` (those in
    the model), ``base_score`` (log10 probability by word counts alone) and ``score``
    (log10 probability by the model). A null text counts as empty."""

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def of_texts(texts: pa.Array) -> pa.Array:
        names = ["n_tokens", "n_known", "base_score", "score"]
        slices = list(_scores(model, texts))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        columns = [pa.array(np.concatenate([s[n] for s in slices]) if slices else [], k) for n, k in zip(names, kinds)]
        return pa.StructArray.from_arrays(columns, names)

    return of_texts(text)
