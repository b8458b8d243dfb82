"""Each student's latest score over the feed of exam rooms, right in any order of arrival.

Of all scored records of a student the one recorded last counts. That is a maximum, so
a keyed streaming aggregate holds one record per student, and a record that comes
weeks late changes it only if it is newer. Nothing is dropped for lateness.

Each micro-batch writes the students that it touched under its own number, replacing what
an interrupted try left there. Every ``MERGE_EVERY`` batches the result is written whole, so that readers
never have to merge more than that many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.sources.fs import folders_in, is_complete
from markbook.streaming.sources import run_to_end

MERGE_EVERY = 50

# Records are compared by these in turn; nulls come first.
_ORDER = ["recorded_at", "arrived_at", "score", "class_id"]
LATEST = T.StructType([
    T.StructField("student_id", T.StringType()), T.StructField("class_id", T.StringType()), T.StructField("score", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()), T.StructField("arrived_at", T.TimestampType()),
])


def latest_scores(records: DataFrame) -> DataFrame:
    """The latest scored record of every student (batch or stream).

    Records without a score are left out, so an absence never replaces a score. Of records with
    one ``recorded_at`` the one that arrived last counts, then the highest score, then
    the last class in code-point order, null being first.
    """
    latest = records.where("score IS NOT NULL").groupBy("student_id").agg(F.max(F.struct(*_ORDER)).alias("latest"))
    return latest.select("student_id", "latest.class_id", "latest.score", "latest.recorded_at", "latest.arrived_at")


def _stored(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The result of all batches so far, or of those before one; none if there are none."""
    numbered = lambda kind: {
        int(path.rpartition("=")[2]): path for path in folders_in(spark, f"{root}/{kind}") if is_complete(spark, path)
    }
    earlier = lambda kind: {n: path for n, path in numbered(kind).items() if before is None or n < before}
    whole, changes = earlier("whole"), earlier("changes")
    base = max(whole, default=-1)
    paths = [whole[n] for n in whole if n == base] + [path for n, path in changes.items() if n > base]
    return latest_scores(spark.read.schema(LATEST).parquet(*paths)) if paths else None


def _write_batch(changed: DataFrame, batch_id: int, root: str) -> None:
    if batch_id % MERGE_EVERY != MERGE_EVERY - 1:
        changed.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        return
    before = _stored(changed.sparkSession, root, batch_id)
    whole = changed if before is None else latest_scores(before.unionByName(changed))
    whole.write.mode("overwrite").parquet(f"{root}/whole/batch={batch_id}")


def start(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep the latest scores under ``root``; a stopped query goes on from its checkpoint."""
    writer = latest_scores(stream).writeStream.outputMode("update").foreachBatch(
        lambda changed, batch_id: _write_batch(changed, batch_id, root)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(stream: DataFrame, root: str, checkpoint: str) -> None:
    run_to_end(start(stream, root, checkpoint))


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each student's latest score so far, as ``student_id, class_id, score, recorded_at, arrived_at``."""
    found = _stored(spark, root)
    return spark.createDataFrame([], LATEST) if found is None else found
