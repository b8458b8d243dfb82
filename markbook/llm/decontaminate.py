"""Benchmark passages in documents, by a prefix-filtered join on rare shingles.

A benchmark item is cut into windows of ten consecutive words; a document holds
an item's passage where all words of a window follow each other in it. Since
every shingle of a window must then occur as well, it is enough to look for one:
the shingle that comes first when all are ordered by rarity in the corpus.
Documents and windows are joined on it. Its place in the window says where the
window would begin; that must lie within the document, and the words there are
compared one by one.

Both sides stay distributed. The driver and the workers only hold filters of a
fixed size, which keep most shingles and documents out of the joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.store import stored
from markbook.llm.words import ALPHANUMERIC, mixed, text_slices, word_spans, words_of

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Bits of a filter, as a power of two: 8 MB at any size of the tables. The more values it holds,
# the more others pass it, too; the joins tell them apart.
FILTER_BITS = 26

_PART_BITS = 15  # what one value of bitmap_construct_agg holds
_BATCH_ROWS = 10_000


def _shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    runs = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        runs = mixed(runs + hashes[i : i + len(runs)])
    return runs


def _word_ranges(row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each text, and the one after its last."""
    end = np.searchsorted(row, np.arange(rows), "right")
    return np.r_[0, end[:-1]], end


def _count_words(texts: pa.Array) -> pa.Array:
    counts = [np.array([], np.int64)]
    for _, data, bounds in text_slices(texts):
        start, _ = word_spans(ALPHANUMERIC[data], bounds)
        counts.append(np.diff(np.searchsorted(start, bounds)))
    return pa.array(np.concatenate(counts), pa.int64())


def _cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each item; a shorter item is one window, one without words has none."""
    for batch in batches:
        for row, data, bounds in text_slices(batch.column("text")):
            words, lower = words_of(data, bounds, ALPHANUMERIC), data.tobytes().lower()
            for i, (first, end) in enumerate(zip(*_word_ranges(words.row, len(bounds) - 1))):
                size, n = min(WINDOW_WORDS, end - first), min(SHINGLE_WORDS, end - first)
                runs = _shingles(words.hash[first:end], n).view(np.int64)
                own = [lower[a:b] for a, b in zip(words.start[first:end], words.end[first:end])]
                starts = range(len(own) - size + 1 if own else 0)
                for k in range(0, len(starts), _BATCH_ROWS):
                    part = starts[k : k + _BATCH_ROWS]
                    yield pa.RecordBatch.from_pydict({
                        "item": pa.array([batch.column("item")[row + i].as_py()] * len(part), pa.string()),
                        "window": pa.array([b" ".join(own[j : j + size]) for j in part], pa.string()),
                        "size": pa.array([size] * len(part), pa.int32()),
                        "shingles": pa.array([runs[j : j + size - n + 1] for j in part], pa.list_(pa.int64())),
                    })


def _filter_of(hashes: DataFrame) -> Broadcast:
    """A bit array, sent to the workers, with a bit set for each value of the one column."""
    bit = F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS)
    parts = hashes.groupBy(F.shiftright(bit, _PART_BITS)).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << _PART_BITS) - 1)))
    )
    bits = np.zeros((1 << FILTER_BITS - _PART_BITS, (1 << _PART_BITS) // 8), np.uint8)
    for number, part in parts.collect():  # 2,048 rows of 4 KB at most
        bits[number] = np.frombuffer(part, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits.ravel())


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _passing_hashes(bits: Broadcast):
    """The filter as a function of a column of hashes."""

    def run(hashes: pa.Array) -> pa.Array:
        return pa.array(_passes(bits.value, hashes.to_numpy(zero_copy_only=False)))

    return F.arrow_udf(run, "boolean")


def _passing(texts: pa.Array, bits: np.ndarray, lengths: list[int]) -> Iterator[tuple]:
    """Shingles of the texts that pass the filter: a slice's first row, bytes, bounds and
    words, with the first word and hash of each shingle."""
    for row, data, bounds in text_slices(texts):
        words = words_of(data, bounds, ALPHANUMERIC)
        for n in lengths:
            runs = _shingles(words.hash, n)
            at = np.flatnonzero(_passes(bits, runs))
            at = at[words.row[at] == words.row[at + n - 1]]
            yield row, data, bounds, words, at, runs[at].view(np.int64)


def _count_shingles(bits: Broadcast, lengths: list[int]):
    """How often the texts have each shingle that passes, slice by slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, hashes in _passing(batch.column("text"), bits.value, lengths):
                found, times = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_pydict({"shingle": found, "times": times.astype(np.int64)})

    return run


def _find_shingles(bits: Broadcast, lengths: list[int]):
    """Each shingle that passes, with the words around it that a window could cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds, words, at, hashes in _passing(batch.column("text"), bits.value, lengths):
                first, end = _word_ranges(words.row, len(bounds) - 1)
                first, end = first[words.row[at]], end[words.row[at]]
                low, high = np.maximum(first, at - WINDOW_WORDS + 1), np.minimum(end, at + WINDOW_WORDS)
                for k in range(0, len(at), _BATCH_ROWS):
                    part = slice(k, k + _BATCH_ROWS)
                    around = [
                        b" ".join(data[a:b].tobytes().lower() for a, b in zip(words.start[i:j], words.end[i:j]))
                        for i, j in zip(low[part], high[part])
                    ]
                    yield pa.RecordBatch.from_pydict({
                        "digest": batch.column("digest").take(pa.array(row + words.row[at[part]])),
                        "shingle": hashes[part],
                        "at": pa.array(at[part] - first[part], pa.int32()),
                        "before": pa.array(at[part] - low[part], pa.int32()),
                        "around": pa.array(around, pa.string()),
                    })

    return run


def _rarest_shingles(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Each different window that may occur in the texts, with its rarest shingle and that one's place."""
    bits = _filter_of(windows.select(F.explode("shingles").alias("shingle")))
    counted = texts.select("text").mapInArrow(_count_shingles(bits, lengths), "shingle long, times long")
    counted = counted.groupBy("shingle").agg(F.sum("times").alias("times"))
    each = windows.dropDuplicates(["window"]).select("window", "size", F.posexplode("shingles").alias("place", "shingle"))
    order = F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "place")
    first = each.join(counted, "shingle", "left").groupBy("window", "size").agg(F.min(order).alias("first"))
    return first.where("first.times > 0").select(
        F.monotonically_increasing_id().alias("number"), "window", "size", "first.shingle", "first.place"
    )


def _matches(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Windows (by ``number``) in texts (by ``digest``), with the place of their first word."""
    bits = _filter_of(windows.select("shingle"))
    found = texts.mapInArrow(
        _find_shingles(bits, lengths), "digest binary, shingle long, at int, before int, around string"
    )
    begin = F.col("before") - F.col("place")
    words = F.slice(F.split("around", " "), F.greatest(begin, F.lit(0)) + 1, F.col("size"))
    return (
        found.join(windows, "shingle")
        .where((begin >= 0) & (F.array_join(words, " ") == F.col("window")))
        .select("digest", "number", (F.col("at") - F.col("place")).alias("begin"), "size")
    )


def benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``passages``: ``n_words`` of the text,
    ``hit_words`` (places, from 0, of the words that lie in some item's window) and
    ``items`` (ids, as strings, of the items with windows there, sorted).

    Words are runs of letters, digits and non-ASCII characters, ASCII letters
    lower-cased. A null or empty text has no words; an item without words has no
    windows; an item without id marks words but is not named. Repeated items are
    named once; without items nothing is marked. Columns of ``docs`` are kept as they
    are, one named ``passages`` excepted. Rows are told apart by a digest of their text
    alone, so ids may repeat or be missing.
    """
    digest = F.unhex(F.sha2(F.col(text), 256))
    texts = docs.select(digest.alias("digest"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    windows = stored(
        items.mapInArrow(_cut_windows, "item string, window string, size int, shingles array<long>"), "item_windows"
    )
    sizes = windows.select(F.least("size", F.lit(SHINGLE_WORDS))).distinct().collect()  # three at most
    lengths = sorted(size for size, in sizes)
    rarest = stored(_rarest_shingles(texts, windows, lengths), "rarest_shingles")
    matches = stored(_matches(texts, rarest, lengths), "matches")

    named = windows.select("window", "item").dropna().distinct().join(rarest, "window").select("number", "item")
    names = matches.select("digest", "number").distinct().join(named, "number")
    names = names.groupBy("digest").agg(F.array_sort(F.collect_set("item")).alias("items"))
    spans = matches.groupBy("digest").agg(F.collect_set(F.struct("begin", "size")).alias("spans"))
    places = F.transform("spans", lambda s: F.sequence(s["begin"], s["begin"] + s["size"] - 1))
    found = spans.join(names, "digest", "left").select(
        "digest", F.array_sort(F.array_distinct(F.flatten(places))).alias("hit_words"), "items"
    )

    n_words = F.arrow_udf(_count_words, "long")(F.col(text))
    docs = docs.withColumn("passages", F.struct(n_words.alias("n_words"), digest.alias("digest")))
    # most documents match nothing and need no shuffle
    may_match = _passing_hashes(_filter_of(matches.select(F.xxhash64("digest"))))(F.xxhash64(digest))
    return _with_passages(docs.where(may_match), found).union(_with_passages(docs.where(~may_match), None))


def _with_passages(docs: DataFrame, found: DataFrame | None) -> DataFrame:
    """``docs`` with what was ``found`` for the digests of their texts, nothing if that is None."""
    kept = [docs[f"`{name}`"] for name in docs.columns if name.lower() != "passages"]
    n_words, words, items = docs["passages"]["n_words"], F.array().cast("array<int>"), F.array().cast("array<string>")
    if found is not None:
        docs = docs.join(found, docs["passages"]["digest"] == found["digest"], "left")
        words, items = F.coalesce(found["hit_words"], words), F.coalesce(found["items"], items)
    passages = F.struct(n_words.alias("n_words"), words.alias("hit_words"), items.alias("items"))
    return docs.select(*kept, passages.alias("passages"))
