"""Joining records to a small per-key summary.

Several operators aggregate first (one row per class, per file, per run) and
then join the result back to the records, for example to keep the rows tied at
a class's highest score. The summary is materialised first and its rows are
counted: a small one is broadcast; for a large one the join is shuffled, and
adaptive execution splits skewed keys. Either way the tasks hold the summary, or
their part of it, in a hash table and pass the records by: a sort-merge join
would hold all records of a task in memory to sort them. In a session with more
than 200 shuffle partitions, the records that are only filtered by a large summary
are dealt over 200 tasks, for the same reason; skewed keys are not split there.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A summary of up to so many rows is broadcast, a larger one shuffled.
MANY_KEYS = 100_000
# Rows for up to so many partitions are written straight to a file for each. For more, Spark first
# gathers all rows of a task in memory, to order them by partition.
MOST_PARTITIONS = 200

_scopes = threading.local()


@contextmanager
def summaries_released():
    """Release, when the block ends, the summaries materialised inside it.

    Jobs that write their results inside the block (a load, a merge, one
    micro-batch) use it so that a long-running stream does not keep one cached
    summary per batch.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    stack.append([])
    try:
        yield
    finally:
        for df in stack.pop():
            df.unpersist()


def _materialised(summary: DataFrame) -> tuple[DataFrame, int]:
    """``summary``, stored, and its number of rows."""
    summary = summary.persist(StorageLevel.MEMORY_AND_DISK)
    stack = getattr(_scopes, "stack", None)
    if stack:
        stack[-1].append(summary)
    return summary, summary.count()


def sized(summary: DataFrame) -> DataFrame:
    """Materialise ``summary``, so that joins with it are planned by its true size."""
    return _materialised(summary)[0]


def _rows_with_keys(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys are in ``summary``, dealt over ``MOST_PARTITIONS`` tasks.

    The keys are fields of one struct, in which nulls are equal. An inner join with the
    distinct keys gives the rows of a semi-join, which Spark would do before it deals the rows.
    """
    place = F.struct(*[rows[k].alias(k) for k in keys])
    kept = summary.select(F.struct(*[F.col(f"__key_{k}").alias(k) for k in keys]).alias("__place"))
    kept = kept.repartition(MOST_PARTITIONS, "__place").distinct().hint("shuffle_hash")
    return rows.repartition(MOST_PARTITIONS, place).join(kept, place == kept["__place"]).drop("__place")


def join_summary(rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``summary`` on ``keys``, matching nulls to nulls.

    The summary's key columns are dropped from the result, which keeps the
    columns of ``rows`` followed by the summary's other columns.
    """
    renamed = summary.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys],
        *[c for c in summary.columns if c not in keys],
    )
    renamed, n_keys = _materialised(renamed)
    if how == "left_semi" and n_keys > MANY_KEYS:
        if int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MOST_PARTITIONS:
            return _rows_with_keys(rows, renamed, keys)
    renamed = renamed.hint("shuffle_hash" if n_keys > MANY_KEYS else "broadcast")
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(renamed[f"__key_{k}"]) for k in keys])
    out = rows.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__key_{k}" for k in keys])
