"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set if it is set in more than half of the
hashes of the text's word shingles. Texts are linked when their fingerprints
differ in few bits.

Links are found by equality: the fingerprint is cut into so few segments that
two linked fingerprints differ by at most one bit in at least one of them. Each
segment is indexed once for every bit position, with that bit left out, so two
segments that differ in one bit agree on one of these variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from markbook.llm.components import connected_components
from markbook.llm.store import stored

SEED = 42
_BLOCK = 1 << 16
# Fingerprints with a segment in common that are compared without splitting them further.
LARGE_GROUP = 1 << 12


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of one text; zero for a text without words.

    ASCII letters are lower-cased, words are separated by ASCII white space, and
    repeated shingles count repeatedly. A text with fewer words than a shingle
    has one shingle of all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingles = iter(words)
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = sum(
        np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        .sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), _BLOCK)
    )
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column form of :func:`text_fingerprint`."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what the pairs within ``max_bits`` connect, at most one per print.

    Breadth-first: what lies near the current print leaves the rest, so a dense
    group costs little more than one pass, and its pairs are never listed.
    """
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            for x in queue.pop():
                near = np.bitwise_count(rest ^ x) <= max_bits
                if near.any():
                    found, rest = rest[near], rest[~near]
                    yield np.full(len(found), x), found
                    queue.append(found)


def _parts_of_group(group: np.ndarray, bit: int) -> Iterator[np.ndarray]:
    """Parts of a group with the segment of ``bit`` in common that hold all pairs within three
    bits: of the four bytes of the other segment, such a pair has one equal at least."""
    for shift in range(32 * (bit < 32), 32 * (bit < 32) + 32, 8):
        byte = group >> np.uint64(shift) & np.uint64(255)
        order = np.argsort(byte, kind="stable")
        yield from np.split(group[order], np.flatnonzero(np.diff(byte[order])) + 1)


def _links_of_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links among the prints of each key; ``keys`` is sorted."""
    bounds = np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)]
    links = [(prints[:0], prints[:0])]
    for i in np.flatnonzero(np.diff(bounds) > 1):
        group = np.unique(prints[bounds[i] : bounds[i + 1]])
        bit = int(keys[bounds[i]]) & 63
        if bit % 32 and len(np.unique(group >> np.uint64(bit) & np.uint64(1))) == 1:
            continue  # equal in the whole segment: found where its first bit is left out
        for part in _parts_of_group(group, bit) if len(group) > LARGE_GROUP else [group]:
            links += _spanning_links(part, max_bits)
    ends = (np.concatenate(end).view(np.int64) for end in zip(*links))
    return pa.RecordBatch.from_arrays([pa.array(end) for end in ends], ["a", "b"])


def _links_of_sorted_keys(max_bits: int):
    """A function over batches sorted by key, whose last key may go on in the next batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.array([], np.int64), np.array([], np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield _links_of_groups(keys[:whole], prints[:whole], max_bits)
            keys, prints = keys[whole:], prints[whole:]
        yield _links_of_groups(keys, prints, max_bits)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints in column ``print``
    as all pairs within ``max_bits`` would. With 3 bits there are two segments."""
    if max_bits != 3:
        raise ValueError("the two 32-bit segments serve a distance of 3 bits")
    left_out = F.col("bit").cast("int")
    cleared = F.col("print").bitwiseAND(F.bitwise_not(F.expr("shiftleft(1L, cast(bit as int))")))
    segment = F.when(left_out < 32, cleared.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(
        F.shiftrightunsigned(cleared, 32)
    )
    variants = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")).select(
        F.shiftleft(segment, 6).bitwiseOR(F.col("bit").cast("long")).alias("key"), "print"
    )
    return (
        variants.repartition("key").sortWithinPartitions("key")
        .mapInArrow(_links_of_sorted_keys(max_bits), "a long, b long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each row's id, ``fingerprint`` and ``component_id``: the smallest id that links reach.

    Equal fingerprints are merged before the search, so copies cost nothing
    there. A null or empty text has fingerprint zero and is linked like any
    other. Rows with a null id keep their row; they link others but never name a
    component, which is null if none of its rows has an id. Repeated rows and
    ids stay as they are, and an empty table gives an empty result.
    """
    rows = stored(
        docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text), shingle_words).alias("print")),
        "fingerprints",
    )
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first_id")), "prints")
    roots = connected_components(fingerprint_links(prints.select("print"), max_bits))
    placed = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = placed.join(smallest, "root").select("print", "component_id")
    return rows.join(members, "print").select(
        F.col("id").alias(doc_id), F.col("print").alias("fingerprint"), "component_id"
    )
