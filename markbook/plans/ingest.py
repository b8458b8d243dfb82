"""Landing score files as a table partitioned by class.

The landed table holds one row per record parsed from the current copy of
each file name: ``student_id, name, score, class_id, source_file``, plus
``file_time`` (the delivery time of the copy the row came from) and
``file_bucket`` (a hash bucket of the file name). It is partitioned by
``class_id`` and then ``file_bucket``: queries on a class read only that
class, and replacing one file's rows rewrites only the partitions of its
bucket, not the whole class, however large the class is.

A load takes any batch of delivered lines. Within the batch only the latest
copy of each file counts; a file whose loaded copy is newer than the batch's
(per the manifest of loaded copies) is left alone. For the remaining files,
all their earlier rows are replaced by the new copy's rows. So loading the
same lines again, or the lines of many deliveries in any order and any
grouping, gives the same table.

A load can keep further per-file tables in step with the rows (``derived``):
each is computed from the new copy's records, keyed by file and class, and
replaced file by file in the same way. The streaming summaries keep per-file
statistics this way and roll them up per class.

Layout under the table folder (names starting with ``_`` are invisible to
table readers):

* ``class_id=<c>/file_bucket=<b>/``  the rows
* ``_layout/``                       the bucket count, fixed when the table is made
* ``_manifest/``                     the loaded copies (source_file, file_time)
* ``_quarantine/file_bucket=<b>/``   lines set aside (source_file, file_time, line, status)
* ``_<derived>/class_id=<c>/file_bucket=<b>/``  derived per-file tables
"""

from __future__ import annotations

from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.operators import records
from markbook.operators.joins import join_summary, summaries_released
from markbook.schemas import LANDED_SCORES
from markbook.sources.fs import exists, has_data
from markbook.sources.partitioned import finish_rewrites, read_partitioned, rewrite_partitions, write_partitions

# Buckets of files in each class of a new table. A load rewrites whole buckets, so
# choose so many that a bucket of the largest class is a few hundred megabytes at
# the size the table will grow to. The count is fixed when the table is made.
N_BUCKETS = 4

PARTITIONS = ["class_id", "file_bucket"]
QUARANTINE_SCHEMA = "source_file string, file_time timestamp, line string, status string, file_bucket int"
MANIFEST_SCHEMA = "source_file string, file_time timestamp"


def file_bucket(source_file, n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(source_file), F.lit(n_buckets)).cast("int")


def table_buckets(spark: SparkSession, table: str, n_buckets: int = N_BUCKETS) -> int:
    """The table's bucket count: stored in ``_layout`` when the table is made,
    ``n_buckets`` for a new table."""
    layout = f"{table}/_layout"
    if exists(spark, layout):
        return int(spark.read.schema("n_buckets int").json(layout).first()["n_buckets"])
    spark.createDataFrame([(int(n_buckets),)], "n_buckets int").coalesce(1).write.json(layout)
    return int(n_buckets)


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed table with its declared schema."""
    return read_partitioned(spark, table, LANDED_SCORES)


def _incoming_copies(spark: SparkSession, current: DataFrame, table: str) -> DataFrame:
    """Files of this batch whose copy is at least as new as any loaded before."""
    copies = current.select("source_file", "file_time").distinct()
    manifest = f"{table}/_manifest"
    if exists(spark, manifest):
        known = (
            spark.read.schema(MANIFEST_SCHEMA).parquet(manifest)
            .groupBy("source_file").agg(F.max("file_time").alias("__known"))
        )
        copies = copies.join(known, "source_file", "left").where(
            F.col("__known").isNull() | (F.col("file_time") >= F.col("__known"))
        ).drop("__known")
    return copies


def replace_files(spark: SparkSession, folder: str, new_rows: DataFrame, incoming: DataFrame,
                  partitions: list[str], touching: Callable[[list[tuple]], None] | None = None) -> list[tuple]:
    """Replace all rows of the ``incoming`` files in ``folder`` by ``new_rows``.

    Only partitions holding a new row or a replaced row are rewritten. Returns
    those partition keys; ``touching`` gets them before anything is replaced.
    """
    finish_rewrites(spark, folder, partitions, new_rows.schema)
    if not has_data(spark, folder):
        affected = [tuple(r) for r in new_rows.select(*partitions).distinct().collect()]
        if touching:
            touching(affected)
        write_partitions(new_rows, folder, partitions)
        return affected
    existing = read_partitioned(spark, folder, new_rows.schema)
    # A few numbers, below the table's bucket count: as values they select partitions before the scan.
    buckets = [r[0] for r in incoming.select("file_bucket").distinct().collect()]
    in_buckets = existing.where(F.col("file_bucket").isin(buckets))
    files = incoming.select("source_file")
    replaced = join_summary(in_buckets, files, ["source_file"], how="left_semi")
    affected = [
        tuple(r) for r in new_rows.select(*partitions).unionByName(replaced.select(*partitions)).distinct().collect()
    ]
    if not affected:
        return []
    if touching:
        touching(affected)
    affected_df = spark.createDataFrame(affected, new_rows.select(*partitions).schema)
    kept = join_summary(in_buckets.join(affected_df, partitions, "left_semi"), files,
                        ["source_file"], how="left_anti")
    rewrite_partitions(spark, folder, kept.unionByName(new_rows), affected, partitions, new_rows.schema)
    return affected


def load_score_lines(spark: SparkSession, lines: DataFrame, table: str, n_buckets: int | None = None,
                     derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                     keep_rows: bool = True, touching: Callable[[list[tuple]], None] | None = None) -> set:
    """Load a batch of delivered lines (value, source_file, file_time) into ``table``.

    ``n_buckets`` only applies when the table is created. With ``keep_rows``
    off, only the derived per-file tables, the quarantine and the manifest
    are kept. Returns the classes whose rows changed. ``touching`` gets the class
    and bucket of what is about to change before each table is changed.
    """
    current = records.current_copies(lines)
    n_buckets = table_buckets(spark, table, n_buckets or N_BUCKETS)
    incoming = _incoming_copies(spark, current, table).withColumn(
        "file_bucket", file_bucket(F.col("source_file"), n_buckets)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if incoming.isEmpty():
            return set()
        fresh = join_summary(current, incoming.select("source_file", "file_time"), ["source_file", "file_time"],
                             how="left_semi")
        validated = records.tokenized_lines(fresh).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parsed = records.derive_class_id(records.records_of_tokenized(validated, ["file_time"]))
            new_rows = parsed.withColumn("file_bucket", file_bucket(F.col("source_file"), n_buckets)).select(
                *LANDED_SCORES.fieldNames()
            ).persist(StorageLevel.MEMORY_AND_DISK)
            bad = validated.where(F.col("status").isin(*records.FATAL_STATUSES)).select(
                "source_file", "file_time", "line", "status",
                file_bucket(F.col("source_file"), n_buckets).alias("file_bucket"),
            )
            changed = set()
            if keep_rows:
                changed |= {k[0] for k in replace_files(spark, table, new_rows, incoming, PARTITIONS, touching)}
            for name, make in (derived or {}).items():
                changed |= {k[0] for k in replace_files(spark, f"{table}/_{name}", make(new_rows), incoming,
                                                        PARTITIONS, touching)}
            replace_files(spark, f"{table}/_quarantine", bad, incoming, ["file_bucket"])
            incoming.select("source_file", "file_time").write.mode("append").parquet(f"{table}/_manifest")
            new_rows.unpersist()
            return changed
        finally:
            validated.unpersist()
    finally:
        incoming.unpersist()


def landed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The landed records: ``student_id, name, score, class_id, source_file``."""
    return read_landed(spark, table).select("student_id", "name", "score", "class_id", "source_file")


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    """Lines of the current copies that were set aside, with file and status."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{table}/_quarantine")


def ingest_score_files(spark: SparkSession, src: str, table: str) -> None:
    """Land every score file under the folder ``src`` into ``table``."""
    from markbook.sources.files import scan_score_files

    with summaries_released():
        load_score_lines(spark, scan_score_files(spark, src), table)
