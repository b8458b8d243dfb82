"""Monitoring delivered score lines: running counts per line status.

Every delivered row counts, including rows of copies later replaced. Each
micro-batch's counts per (status, file copy) are written under the batch's
id, overwriting on replay, so a batch replayed after a failure is counted
once. The running result adds up all batches; its size depends on the number
of file copies, not of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.operators.records import validate_scores
from markbook.streaming.sources import run_to_end

PARTIALS = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    counts = validate_scores(batch).groupBy("status", "source_file", "file_time").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    counts.write.mode("overwrite").parquet(f"{root}/partials/batch_id={batch_id}")


def start(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: _write_batch(df, batch_id, root)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(stream: DataFrame, root: str, checkpoint: str) -> None:
    run_to_end(start(stream, root, checkpoint))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct delivered copies per status, over all batches so far."""
    partials = spark.read.schema(PARTIALS).parquet(f"{root}/partials")
    return partials.groupBy("status").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.count_distinct("source_file", "file_time").alias("n_files"),
    )
