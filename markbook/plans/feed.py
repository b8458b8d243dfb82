"""Queries over the feed of exam rooms (``score_feed``) in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import intervals
from markbook.sources.tables import read_table


def class_average_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Each class's average score with its 95% confidence interval."""
    return intervals.class_average_intervals(read_table(spark, base, "score_feed"))
