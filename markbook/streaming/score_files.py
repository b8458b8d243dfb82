"""Landing score files continuously, with per-class results kept up to date.

Each micro-batch of delivered lines is loaded into the class-partitioned
landed table (``markbook.plans.ingest``): the current copy of each file
replaces the rows of its earlier copies, and older copies arriving late are
ignored. Loads are idempotent, so a batch replayed after a failure changes
nothing, and progress is kept in the checkpoint folder.

Alongside the rows, each load replaces per-file partial results (statistics
with holders, band counts), keyed by class and file. After the load, only the
classes the batch touched are rolled up again from those partials, whose size
is the number of files of the class rather than of its records, and rewritten
in the per-class result tables.

Folders under ``root``: ``landed`` (the table and its per-file partials),
``class_stats`` and ``class_grades`` (partitioned by class). ``outputs``
chooses what is kept: ``rows`` (the landed records), ``stats``, ``grades``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.operators import grades, rollups, stats
from markbook.operators.joins import summaries_released
from markbook.plans import ingest
from markbook.schemas import BAND_COLUMNS, HOLDERS
from markbook.sources.fs import exists
from markbook.sources.partitioned import read_partitioned, rewrite_partitions
from markbook.streaming.sources import run_to_end

FILE_KEYS = ["class_id", "source_file", "file_time", "file_bucket"]
OUTPUTS = ("rows", "stats", "grades")

_FILE_KEYS = [T.StructField("class_id", T.StringType()), T.StructField("source_file", T.StringType()),
              T.StructField("file_time", T.TimestampType()), T.StructField("file_bucket", T.IntegerType())]
_CLASS_KEY = [T.StructField("class_id", T.StringType())]
_STATS = [T.StructField("n_students", T.LongType()), T.StructField("score_sum", T.LongType()),
          T.StructField("avg_score", T.LongType()), T.StructField("max_score", T.IntegerType()),
          T.StructField("max_holders", HOLDERS), T.StructField("min_score", T.IntegerType()),
          T.StructField("min_holders", HOLDERS)]
_BANDS = [T.StructField(c, T.LongType()) for c in BAND_COLUMNS]
SCHEMAS = {
    "file_stats": T.StructType(_FILE_KEYS + _STATS),
    "file_grades": T.StructType(_FILE_KEYS + _BANDS),
    "class_stats": T.StructType(_CLASS_KEY + _STATS),
    "class_grades": T.StructType(_CLASS_KEY + _BANDS),
}


def file_stats(records: DataFrame) -> DataFrame:
    """Statistics with holders per (class, file copy)."""
    return stats.class_stats(records, group=FILE_KEYS)


def file_grades(records: DataFrame) -> DataFrame:
    """Band counts per (class, file copy)."""
    return grades.class_grade_distribution(records, group=FILE_KEYS)


def _schema(name: str) -> T.StructType:
    return SCHEMAS[name]


def _refresh(spark: SparkSession, root: str, partial: str, result: str, combine, changed: set) -> None:
    if not changed:
        return
    keys = sorted(changed)
    partials = read_partitioned(spark, f"{root}/landed/_{partial}", _schema(partial)).where(
        F.col("class_id").isin(keys)
    )
    rewrite_partitions(spark, f"{root}/{result}", combine(partials), [(k,) for k in keys], ["class_id"],
                       _schema(result))


def _combine_stats(partials: DataFrame) -> DataFrame:
    return rollups.combine_summaries(partials, ["class_id"])


def _combine_grades(partials: DataFrame) -> DataFrame:
    return grades.sum_band_counts(partials, ["class_id"]).select("class_id", *BAND_COLUMNS)


def process_batch(spark: SparkSession, batch: DataFrame, root: str, outputs=OUTPUTS,
                  n_buckets: int | None = None, epoch: int = 0) -> None:
    """Load one batch of delivered lines and refresh the touched classes.

    The classes are noted under the batch's number before anything is replaced.
    If the job stops before they are refreshed, the batch comes again, and the note
    has the classes that its own rows no longer show.
    """
    noted = f"{root}/_touched/{epoch}"

    def touching(keys: list[tuple]) -> None:
        if keys:
            spark.createDataFrame([(k[0],) for k in keys], "class_id string").distinct().coalesce(1).write.mode("append").json(noted)

    derived = {}
    if "stats" in outputs:
        derived["file_stats"] = file_stats
    if "grades" in outputs:
        derived["file_grades"] = file_grades
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with summaries_released():
            changed = ingest.load_score_lines(spark, batch, f"{root}/landed", n_buckets, derived,
                                              keep_rows="rows" in outputs, touching=touching)
            if exists(spark, noted):
                changed |= {r[0] for r in spark.read.schema("class_id string").json(noted).distinct().collect()}
            if "stats" in outputs:
                _refresh(spark, root, "file_stats", "class_stats", _combine_stats, changed)
            if "grades" in outputs:
                _refresh(spark, root, "file_grades", "class_grades", _combine_grades, changed)
    finally:
        batch.unpersist()


def start(stream: DataFrame, root: str, checkpoint: str, outputs=OUTPUTS, available_now: bool = True,
          n_buckets: int | None = None):
    """Start the landing query over a stream of delivered lines."""
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch: process_batch(df.sparkSession, df, root, outputs, n_buckets, epoch)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(stream: DataFrame, root: str, checkpoint: str, outputs=OUTPUTS, n_buckets: int | None = None) -> None:
    """Process everything available now, then stop."""
    run_to_end(start(stream, root, checkpoint, outputs, True, n_buckets))


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    return ingest.landed_rows(spark, f"{root}/landed")


def class_stats(spark: SparkSession, root: str) -> DataFrame:
    """The maintained per-class statistics."""
    return read_partitioned(spark, f"{root}/class_stats", _schema("class_stats")).select(
        "class_id", "n_students", "score_sum", "avg_score", "max_score", "max_holders", "min_score", "min_holders"
    )


def grade_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The maintained per-class band counts plus their total."""
    return grades.rollup_class_grades(read_partitioned(spark, f"{root}/class_grades", _schema("class_grades")))
