"""Merging daily batches of exam records into a stored per-class summary.

The store keeps two Parquet tables, each partitioned by a fixed number of class buckets:

* ``day_partials``: class statistics with holders per UTC day and class. Merging a
  batch replaces the rows of its days, so a day merged twice is counted once, and
  days can come in any order.
* ``summary``: one row per class, the combination of that class's day partials.

A merge rewrites the buckets of the classes that had or have records on the batch's days. It
handles one row per day and class, not the records, and what it keeps on the driver
are bucket numbers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.operators import rollups, stats
from markbook.operators.joins import join_summary, summaries_released
from markbook.schemas import CLASS_STATS_COLUMNS, HOLDERS
from markbook.sources.fs import exists
from markbook.sources.partitioned import finish_rewrites, read_partitioned, rewrite_partitions
from markbook.streaming.daily import utc_day

# Partitions of each table. A store keeps the number that it began with.
BUCKETS = 16

_STATS = [T.StructField("n_students", T.LongType()), T.StructField("score_sum", T.LongType()),
          T.StructField("avg_score", T.LongType()), T.StructField("max_score", T.IntegerType()),
          T.StructField("max_holders", HOLDERS), T.StructField("min_score", T.IntegerType()),
          T.StructField("min_holders", HOLDERS)]
PARTIALS = T.StructType([T.StructField("day", T.DateType()), T.StructField("class_id", T.StringType())] + _STATS
                        + [T.StructField("bucket", T.IntegerType())])
SUMMARY = T.StructType([T.StructField("class_id", T.StringType())] + _STATS
                       + [T.StructField("bucket", T.IntegerType())])


def class_bucket(class_id) -> F.Column:
    return F.pmod(F.xxhash64(class_id), F.lit(BUCKETS)).cast("int")


def merge_days(spark: SparkSession, rows: DataFrame, store: str) -> None:
    """Merge exam records of one or more whole UTC days into ``store``."""
    with summaries_released():
        _merge_days(spark, rows, store)


def _merge_days(spark: SparkSession, rows: DataFrame, store: str) -> None:
    partials_path, summary_path = f"{store}/day_partials", f"{store}/summary"
    for path, schema in ((partials_path, PARTIALS), (summary_path, SUMMARY)):
        finish_rewrites(spark, path, ["bucket"], schema)
    rows = rows.withColumn("day", utc_day(F.col("recorded_at")))
    days = rows.select("day").distinct()
    new = stats.class_stats(rows, group=["day", "class_id"]).withColumn("bucket", class_bucket(F.col("class_id")))
    new = new.select(*PARTIALS.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
    touched, kept = new.select("bucket"), None
    if exists(spark, partials_path):
        before = read_partitioned(spark, partials_path, PARTIALS)
        touched = touched.union(join_summary(before, days, ["day"], how="left_semi").select("bucket"))
        kept = join_summary(before, days, ["day"], how="left_anti")
    buckets = sorted(r["bucket"] for r in touched.distinct().collect())
    if buckets:
        own = F.col("bucket").isin(buckets)
        content = new if kept is None else kept.where(own).unionByName(new)
        rewrite_partitions(spark, partials_path, content, [(b,) for b in buckets], ["bucket"], PARTIALS)
        partials = read_partitioned(spark, partials_path, PARTIALS).where(own)
        combined = rollups.combine_summaries(partials.drop("day"), ["class_id", "bucket"])
        rewrite_partitions(spark, summary_path, combined.select(*SUMMARY.fieldNames()),
                           [(b,) for b in buckets], ["bucket"], SUMMARY)
    new.unpersist()


def summary(spark: SparkSession, store: str) -> DataFrame:
    """The stored per-class summary, in the columns of ``class_stats``."""
    return read_partitioned(spark, f"{store}/summary", SUMMARY).select(*CLASS_STATS_COLUMNS)
