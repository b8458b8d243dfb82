"""Choosing the labelled rows that a model is fitted to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def hash_remainder(row_id: str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``; null for a null id."""
    return F.crc32(F.col(row_id).cast("string").cast("binary")) % divisor


def label_sample(labelled: DataFrame, counts: dict[int, float], rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each ``label``, or all if there are fewer.

    ``counts`` has the number of rows by label. The choice depends on a hash of
    the column ``id`` only, so it is the same however the rows are stored.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(_STEPS))
    chosen = [
        (F.col("label") == label) & (place < int(min(1.0, rows_per_label / max(1, count)) * _STEPS))
        for label, count in counts.items()
    ]
    return labelled.where(reduce(Column.__or__, chosen))
