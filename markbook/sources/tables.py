"""Readers for the stored tables, with explicit schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.schemas import EXAM_SCORES, REPORT_LINES, SCORE_FEED, SCORE_LINES

SCHEMAS = {
    "score_lines": SCORE_LINES,
    "exam_scores": EXAM_SCORES,
    "score_feed": SCORE_FEED,
    "class_reports": REPORT_LINES,
    "grade_reports": REPORT_LINES,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_exam_scores(spark: SparkSession, base: str) -> DataFrame:
    """Typed score records."""
    return read_table(spark, base, "exam_scores")


def spread_small_scan(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A table stored as one large row group is read by one task, and so would
    be the per-line parsing that follows. Large tables scan as many splits and
    are left as they are, so they are never shuffled for this.

    Rows are dealt by their place in their Parquet file, which a repeated task finds again.
    Without a key, Spark would first sort all rows of each task to that end.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        place = F.col("_metadata.row_index").alias("__place")
        return df.select("*", place).repartition(cores, "__place").drop("__place")
    return df


def read_score_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw score lines; the text parsing that follows runs on all cores."""
    return spread_small_scan(read_table(spark, base, "score_lines"), spark)
