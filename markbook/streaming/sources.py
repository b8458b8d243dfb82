"""Streaming sources: folders of Parquet files that arrive over time.

A delivered score file arrives as Parquet rows ``value, source_file,
file_time`` (all rows of one copy in one file); exam records arrive as
Parquet files of ``exam_scores`` rows. ``pattern`` limits the source to file
names matching a glob, so a folder holding several tables can serve one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.schemas import EXAM_SCORES, SCORE_FEED, SCORE_LINES


def _stream(spark: SparkSession, schema, folder: str, pattern: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def score_line_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    return _stream(spark, SCORE_LINES, folder, pattern, max_files)


def exam_score_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    return _stream(spark, EXAM_SCORES, folder, pattern, max_files)


def score_feed_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    return _stream(spark, SCORE_FEED, folder, pattern, max_files)


def run_to_end(query) -> None:
    """Wait for a query started with an available-now trigger; raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
