"""Packing documents into training sequences by vector best fit.

A sequence has room for so many tokens, so many documents and so much attention
cost (the sum of squared lengths). Pieces are placed from the longest to the
shortest, each into the open sequence that it fits under every one of these
limits and that it leaves with the least room, by a weighted norm of what
remains; if it fits none, it opens a new one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.store import stored
from markbook.llm.tokens import text_encoder

# Tokens that one task packs together.
POOL_TOKENS = 1 << 23
# Sequences that lack more than this share of their tokens are taken apart and
# packed again, together with those of other tasks.
LOOSE = 0.005

SCHEMA = "doc_id long, piece int, start long, ids binary, sequence_id long, offset long, full boolean"
_NAMES = ["doc_id", "piece", "start", "ids", "sequence_id", "offset", "full"]


@dataclass(frozen=True)
class Limits:
    """What a sequence has room for, and how much the room left in each counts."""

    tokens: int = 2048
    documents: int = 2048
    attention: float = 2048.0**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    room = np.array([limits.tokens, limits.documents, limits.attention], float)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    if (needs > room).any():
        raise ValueError("a piece is larger than a sequence")
    scale = np.array(limits.weights) / room**2
    left, names = np.zeros((len(lengths), 3)), np.zeros(len(lengths), np.int64)  # of open sequences
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n_open = opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = needs[i]
        after = left[:n_open] - need
        fits = np.flatnonzero((after >= 0).all(axis=1))
        if len(fits):
            at = fits[np.argmin((after[fits] ** 2) @ scale)]
        else:
            at, left[n_open], names[n_open] = n_open, room, opened
            n_open, opened = n_open + 1, opened + 1
        sequence[i], offset[i] = names[at], limits.tokens - left[at, 0]
        left[at] -= need
        if left[at].min() <= 0:  # closed: the last open one takes its place
            n_open -= 1
            left[at], names[at] = left[n_open], names[n_open]
    return sequence, offset


def _packed(pieces: list[tuple], limits: Limits, first: int) -> tuple[pa.RecordBatch, int]:
    """Rows for a pool of pieces (id, piece, start, ids), and the next sequence number."""
    lengths = np.array([len(p[3]) // 4 for p in pieces])
    sequence, offset = best_fit(lengths, limits)
    filled = np.bincount(sequence, lengths)
    columns = [pa.array(column, kind) for column, kind in zip(zip(*pieces), (pa.int64(), pa.int32(), pa.int64(), pa.binary()))]
    columns += [pa.array(sequence + first), pa.array(offset), pa.array((filled >= (1 - LOOSE) * limits.tokens)[sequence])]
    return pa.RecordBatch.from_arrays(columns, _NAMES), first + len(filled)


def _pools(pieces: Iterator[tuple], limits: Limits, stage: int) -> Iterator[pa.RecordBatch]:
    """Pack a partition's pieces, pool by pool. Sequence numbers are unique by stage, partition and count."""
    number = (stage << 62) + (TaskContext.get().partitionId() << 36)
    pool, size = [], 0
    for piece in pieces:
        pool.append(piece)
        size += len(piece[3]) // 4
        if size >= POOL_TOKENS:
            rows, number = _packed(pool, limits, number)
            yield rows
            pool, size = [], 0
    if pool:
        yield _packed(pool, limits, number)[0]


def _pack_texts(tokenizer_file: str, end_id: int, limits: Limits):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                # a first piece of what is over, then whole sequences
                cuts = [0, *range(len(ids) % limits.tokens or limits.tokens, len(ids) + 1, limits.tokens)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    yield doc_id, piece, a, ids[a:b].tobytes()

    return lambda batches: _pools(pieces(batches), limits, 0)


def _pack_again(limits: Limits):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    return lambda batches: _pools(pieces(batches), limits, 1)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, limits: Limits = Limits(),
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token sequences made of whole documents, each ended by ``end_id``.

    Returns a row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``ids`` (little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset``, its place there. Only documents longer than a
    sequence are cut; their first piece has what is over, the others fill sequences.

    Each task packs what it has read; sequences that it could not fill are packed
    again with those of the other tasks, so few are left with room. A null text
    counts as empty and has the end id alone. Rows with a null or repeated id are
    packed like any others, and an empty table gives no sequences.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    packed = stored(rows.mapInArrow(_pack_texts(tokenizer_file, end_id, limits), SCHEMA), "packed")
    loose = packed.where("not full").select("doc_id", "piece", "start", "ids")
    size = loose.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    again = loose.repartition(math.ceil(size / 4 / POOL_TOKENS) or 1).mapInArrow(_pack_again(limits), SCHEMA)
    return packed.where("full").union(again).drop("full")
