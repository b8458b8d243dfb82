"""The overall highest and lowest scores, with all their holders, kept up to
date over the exam record stream.

The state is a small table of the rows currently at either extreme, stored as
one version per micro-batch (``state/batch_id=N``). Batch N reads the latest
version before N, merges the batch's rows at the new extremes and writes
version N, overwriting it if the batch is replayed after a failure. A running
query removes the versions that it wrote itself once two later ones exist.
Holders stay rows of a table, so a large tie is never gathered into one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.sources.fs import exists
from markbook.sources.partitioned import remove_own_folder
from markbook.streaming.sources import run_to_end

STATE = T.StructType([
    T.StructField("extreme", T.StringType()),
    T.StructField("class_id", T.StringType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])
COLUMNS = ["extreme", "class_id", "student_id", "name", "score"]


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root}/state"
    return spark.read.schema(STATE).parquet(path) if exists(spark, path) else None


def _previous(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    versions = _versions(spark, root)
    if versions is None:
        return None
    last = versions.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return versions.where(F.col("batch_id") == last).select(*COLUMNS)


def _merge_batch(batch: DataFrame, batch_id: int, root: str) -> bool:
    """Write the version of this batch; false if there is nothing to write."""
    spark = batch.sparkSession
    scored = batch.where(F.col("score").isNotNull()).select("class_id", "student_id", "name", "score")
    prev = _previous(spark, root, batch_id)
    bounds = scored.agg(F.max("score").alias("hi"), F.min("score").alias("lo")).first()
    hi, lo = bounds["hi"], bounds["lo"]
    if prev is not None:
        p = prev.groupBy("extreme").agg(F.max("score").alias("s")).collect()
        old = {r["extreme"]: r["s"] for r in p}
        if old.get("max") is not None:
            hi = old["max"] if hi is None else max(hi, old["max"])
        if old.get("min") is not None:
            lo = old["min"] if lo is None else min(lo, old["min"])
    parts = []
    if hi is not None:
        parts.append(scored.where(F.col("score") == hi).select(F.lit("max").alias("extreme"), "*"))
    if lo is not None:
        parts.append(scored.where(F.col("score") == lo).select(F.lit("min").alias("extreme"), "*"))
    if prev is not None:
        parts.append(prev.where(((F.col("extreme") == "max") & (F.col("score") == F.lit(hi)))
                                | ((F.col("extreme") == "min") & (F.col("score") == F.lit(lo)))))
    if not parts:
        return False
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}")
    return True


def start(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    written = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _merge_batch(batch, batch_id, root):
            written.append(batch_id)
        while len(written) > 2:
            remove_own_folder(batch.sparkSession, f"{root}/state/batch_id={written.pop(0)}")

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(stream: DataFrame, root: str, checkpoint: str) -> None:
    run_to_end(start(stream, root, checkpoint))


def current_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The holders of the highest ('max') and lowest ('min') score so far."""
    versions = _versions(spark, root)
    if versions is None:
        return spark.createDataFrame([], T.StructType(STATE.fields[:-1]))
    last = versions.agg(F.max("batch_id")).scalar()
    return versions.where(F.col("batch_id") == last).select(*COLUMNS)
