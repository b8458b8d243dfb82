"""Daily counts of recorded scores per class over the exam record stream.

Two flavours:

* ``start_running`` keeps every (day, class) count open for ever, so a record
  arriving weeks late is still added to its own day. The state holds one entry
  per day and class; each trigger rewrites the complete (small) result table.
* ``start_watermarked`` closes a day once the stream's event time has passed
  its end by ``lateness``; later records for it are dropped, the state of
  closed days is released, and each day is appended to the result exactly once
  by the file sink.

Days are UTC calendar days of ``recorded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.streaming.sources import run_to_end

SECONDS_PER_DAY = 86_400


def utc_day(ts) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def _counts() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("n_records"),
        F.count("score").alias("n_scored"),
        F.count_if(F.col("score").isNull()).alias("n_absent"),
    ]


def daily_class_counts(records: DataFrame) -> DataFrame:
    """Records, scored records and absences per UTC day and class (batch or stream)."""
    return records.groupBy(utc_day(F.col("recorded_at")).alias("day"), "class_id").agg(*_counts())


def start_running(stream: DataFrame, result: str, checkpoint: str, available_now: bool = True):
    """Running daily counts; the complete result is rewritten at each trigger."""
    writer = (
        daily_class_counts(stream).writeStream.outputMode("complete")
        .foreachBatch(lambda df, _: df.write.mode("overwrite").parquet(result))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def watermarked_daily_counts(stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Daily per-class counts that close ``lateness`` after the day ends."""
    return (
        stream.withWatermark("recorded_at", lateness)
        .groupBy(F.window("recorded_at", "1 day").alias("w"), "class_id")
        .agg(*_counts())
        .select(utc_day(F.col("w.start")).alias("day"), "class_id", "n_records", "n_scored", "n_absent")
    )


def start_watermarked(stream: DataFrame, result: str, checkpoint: str, lateness: str = "2 days",
                      available_now: bool = True):
    writer = (
        watermarked_daily_counts(stream, lateness).writeStream.outputMode("append")
        .format("parquet").option("path", result).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(query) -> None:
    run_to_end(query)


def read_result(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.schema(
        "day date, class_id string, n_records bigint, n_scored bigint, n_absent bigint"
    ).parquet(result)
