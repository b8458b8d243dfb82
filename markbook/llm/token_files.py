"""Token ids on disk, compressed by a grammar of repeated pairs.

Documents are encoded in id order and written in blocks. Within a block the most
frequent pairs of neighbouring symbols are replaced by new symbols, again and
again, with a rule for each; pairs never reach from one document into the next.
The rules and the length that each expands to are stored with the block, so one
document, or one token of it, is decoded without the others.

A block is a row of a Parquet table:

* ``shard``, ``block``: its place in the order of documents;
* ``doc_ids``, ``n_tokens``, ``symbol_ends``: by document, the id, the number of
  tokens, and where its symbols end;
* ``rounds``: the first new symbol of each round of replacements;
* ``rules``, ``rule_lengths``, ``symbols``: little-endian unsigned 32-bit numbers:
  the pair behind each new symbol, the tokens it stands for, and the document symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.llm.tokens import text_encoder

# Tokens in a block, and a document more at most.
BLOCK_TOKENS = 1 << 20
# A pair gets a rule if it occurs so often in the block.
LEAST_PAIRS = 64
# Replacements go on while a round shortens the block by this share.
LEAST_GAIN = 0.03

BLOCK_SCHEMA = (
    "shard int, block int, doc_ids array<long>, n_tokens array<int>, symbol_ends array<int>, "
    "rounds array<long>, rules binary, rule_lengths binary, symbols binary"
)
_ARROW_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())),
     ("symbol_ends", pa.list_(pa.int32())), ("rounds", pa.list_(pa.int64())), ("rules", pa.binary()),
     ("rule_lengths", pa.binary()), ("symbols", pa.binary())]
)


def _alternate(chosen: np.ndarray) -> np.ndarray:
    """Every other place of each run of chosen places, so that no two pairs overlap."""
    at = np.flatnonzero(chosen)
    run_start = np.r_[True, np.diff(at) > 1] if len(at) else np.array([], bool)
    first = at[np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))]
    return at[(at - first) % 2 == 0]


def replace_pairs(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Shorten ``symbols`` by rules for frequent pairs; ``ends`` marks where documents end.

    Returns the new symbols and ends, the rules (rows of two symbols) and the first
    new symbol of each round. New symbols follow the largest one given.
    """
    symbols = symbols.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    rules, rounds = [np.zeros((0, 2), np.uint32)], []
    fresh = int(symbols.max(initial=0)) + 1
    while len(symbols) > 1:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        inner = ~last[:-1]
        ordered = np.sort(pairs[inner])
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.array([], int)
        often = np.diff(np.r_[starts, len(ordered)]) >= LEAST_PAIRS
        frequent = ordered[starts[often]]
        if not len(frequent):
            break
        # most pairs are ruled out by a table over their hashes
        place = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        maybe = np.zeros(1 << 20, bool)
        maybe[place(frequent)] = True
        near = np.flatnonzero(maybe[place(pairs)] & inner)
        number = np.minimum(np.searchsorted(frequent, pairs[near]), len(frequent) - 1)
        same = frequent[number] == pairs[near]
        chosen = np.zeros(len(pairs), bool)
        chosen[near[same]] = True
        at = _alternate(chosen)
        numbers = np.zeros(len(pairs), np.uint32)
        numbers[near[same]] = number[same]
        symbols[at] = numbers[at] + np.uint32(fresh)
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([frequent >> np.uint64(32), frequent & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        rounds.append(fresh)
        fresh += len(frequent)
        if len(at) < LEAST_GAIN * len(keep):
            break
    lengths = np.diff(np.r_[0, ends])
    new_ends = np.zeros(len(ends), np.int64)
    new_ends[lengths > 0] = np.flatnonzero(last) + 1
    return symbols, np.maximum.accumulate(new_ends), np.concatenate(rules), rounds


def expand(symbols: np.ndarray, rules: np.ndarray, rounds: list[int]) -> np.ndarray:
    """The tokens behind ``symbols``: undo the rounds, the last one first."""
    for first in reversed(rounds):
        new = symbols >= first
        place = np.arange(len(symbols)) + np.cumsum(new) - new
        out = np.empty(len(symbols) + int(new.sum()), np.uint32)
        out[place[~new]] = symbols[~new]
        pair = rules[symbols[new] - np.uint32(rounds[0])]
        out[place[new]], out[place[new] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def _expanded_lengths(rules: np.ndarray, rounds: list[int]) -> np.ndarray:
    lengths = np.ones(len(rules), np.uint32)
    for first, end in zip(rounds, [*rounds[1:], (rounds[0] if rounds else 0) + len(rules)]):
        own = slice(first - rounds[0], end - rounds[0])
        parts = rules[own].astype(np.int64) - rounds[0]
        lengths[own] = np.where(parts >= 0, lengths[np.maximum(parts, 0)], 1).sum(axis=1)
    return lengths


def _write_blocks(tokenizer_file: str, end_id: int):
    """Encode the documents of a partition, which are in id order, into blocks."""

    def block(number: int, doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        n_tokens = np.array([len(i) for i in ids])
        symbols, ends, rules, rounds = replace_pairs(np.concatenate(ids), np.cumsum(n_tokens))
        row = {
            "shard": TaskContext.get().partitionId(), "block": number, "doc_ids": doc_ids, "n_tokens": n_tokens,
            "symbol_ends": ends, "rounds": rounds, "rules": rules.astype("<u4").tobytes(),
            "rule_lengths": _expanded_lengths(rules, rounds).astype("<u4").tobytes(),
            "symbols": symbols.astype("<u4").tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], _ARROW_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        number, doc_ids, ids, size = 0, [], [], 0
        for batch in batches:
            for doc_id, own in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                doc_ids.append(doc_id)
                ids.append(np.append(own, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield block(number, doc_ids, ids)
                    number, doc_ids, ids, size = number + 1, [], [], 0
        if ids:
            yield block(number, doc_ids, ids)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the blocks to a new table at ``path``.

    Documents are in ascending order of ``doc_id``, those without id first; rows
    with equal ids follow each other in the order of their texts. A null text
    counts as empty and has the end id alone.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    (
        rows.repartitionByRange("id").sortWithinPartitions("id", "text")
        .mapInArrow(_write_blocks(tokenizer_file, end_id), BLOCK_SCHEMA)
        .write.option("compression", "zstd").parquet(path)
    )


def read_document(block, number: int) -> np.ndarray:
    """The tokens of one document of a block (a row of the table), decoded alone."""
    rules = np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    first = block["symbol_ends"][number - 1] if number else 0
    symbols = np.frombuffer(block["symbols"], "<u4")[first : block["symbol_ends"][number]]
    return expand(symbols, rules, block["rounds"])


def read_token(block, number: int, place: int) -> int:
    """Token ``place`` of one document: the lengths of the rules lead to it."""
    rules = np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    lengths = np.frombuffer(block["rule_lengths"], "<u4")
    first = block["symbol_ends"][number - 1] if number else 0
    symbols = np.frombuffer(block["symbols"], "<u4")[first : block["symbol_ends"][number]].astype(np.int64)
    base = block["rounds"][0] if block["rounds"] else 1 << 32
    length = lambda s: np.where(s >= base, lengths[np.maximum(s - base, 0)], 1) if len(lengths) else np.ones(len(s))
    while True:
        ends = np.cumsum(length(symbols))
        at = int(np.searchsorted(ends, place, "right"))
        place -= int(ends[at - 1]) if at else 0
        if symbols[at] < base:
            return int(symbols[at])
        symbols = rules[symbols[at] - base].astype(np.int64)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            tokens = expand(
                np.frombuffer(block["symbols"], "<u4"), np.frombuffer(block["rules"], "<u4").reshape(-1, 2), block["rounds"]
            ).astype("<u4")
            ends = np.cumsum(block["n_tokens"])
            starts = ends - block["n_tokens"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"]),
                 pa.array([tokens[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                ["doc_id", "start", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before) and ``ids`` (little-endian
    unsigned 32-bit numbers) of every document in the table at ``path``."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    starts = sizes.withColumn("block_start", before(Window.partitionBy("shard").orderBy("block"))).join(shards, "shard")
    starts = starts.select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))
    return blocks.join(starts, ["shard", "block"]).mapInArrow(_read_blocks, "doc_id long, start long, ids binary")
