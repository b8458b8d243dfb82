"""Rewriting some partitions of a partitioned Parquet table.

Tables here are plain Parquet folders with Hive-style partitions. To change a
few partitions, the job writes their complete new content to a staging
folder inside the table (hidden from readers by its ``_`` prefix), then lets
Spark's dynamic partition overwrite replace exactly those partitions. Staging
first means no job ever reads and overwrites the same files. A partition
whose new content is empty is emptied by overwriting its folder with an empty
file, since dynamic overwrite only replaces partitions that receive rows.

A run that stops while partitions are being replaced can leave some of them
without their rows. The staging folder then still has all of them, and
``finish_rewrites`` replaces the partitions again from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.sources.fs import exists, folders_in, is_complete

# Characters that Hive-style partition paths escape as %XX.
_ESCAPED = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(1, 32)} | {"\x7f"}


def escape_partition_value(value: str) -> str:
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


def partition_path(folder: str, partitions: list[str], values) -> str:
    return folder + "".join(f"/{p}={escape_partition_value(str(v))}" for p, v in zip(partitions, values))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job made itself (a staging folder)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def rebalanced(rows: DataFrame, partitions: list[str]) -> DataFrame:
    """Gather each partition's rows into few tasks before a partitioned write,
    so it gets few files; adaptive execution splits partitions that are too
    large for one task and merges small ones."""
    return rows.hint("rebalance", *partitions)


def write_partitions(rows: DataFrame, folder: str, partitions: list[str]) -> None:
    """Write ``rows``, replacing only the partitions they fall in."""
    (rebalanced(rows, partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(folder))


def rewrite_partitions(spark: SparkSession, folder: str, content: DataFrame, affected: list[tuple],
                       partitions: list[str], schema: T.StructType) -> None:
    """Make ``content`` the whole content of the ``affected`` partitions of ``folder``.

    ``content`` may only hold rows of affected partitions. ``schema`` is the
    table's full schema, partition columns included.
    """
    staging = f"{folder}/_staging/{uuid.uuid4().hex}"
    rebalanced(content, partitions).write.partitionBy(*partitions).parquet(staging)
    keys = T.StructType([schema[name] for name in partitions])
    spark.createDataFrame(affected, keys).coalesce(1).write.parquet(f"{staging}/_affected")
    _replace_from(spark, staging, folder, partitions, schema)
    remove_own_folder(spark, staging)


def _replace_from(spark: SparkSession, staging: str, folder: str, partitions: list[str], schema: T.StructType) -> None:
    """Replace the partitions noted in ``staging`` by what it holds for them. Doing so again changes nothing."""
    staged = spark.read.schema(schema).parquet(staging)
    present = {tuple(r) for r in staged.select(*partitions).distinct().collect()}
    write_partitions(staged, folder, partitions)
    data_schema = T.StructType([f for f in schema.fields if f.name not in partitions])
    empty = spark.createDataFrame([], data_schema)
    for key in spark.read.parquet(f"{staging}/_affected").collect():
        if tuple(key) not in present:
            empty.write.mode("overwrite").parquet(partition_path(folder, partitions, key))
    spark.range(0).write.mode("overwrite").parquet(f"{staging}/_finished")


def finish_rewrites(spark: SparkSession, folder: str, partitions: list[str], schema: T.StructType) -> None:
    """Finish what an earlier run began to replace in ``folder``; call it before reading the table to change it.

    Folders of earlier runs stay where they are, marked as finished.
    """
    for staging in folders_in(spark, f"{folder}/_staging"):
        if is_complete(spark, f"{staging}/_affected") and not exists(spark, f"{staging}/_finished"):
            _replace_from(spark, staging, folder, partitions, schema)


def read_partitioned(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema (no type inference of
    partition values, so class '07' stays text)."""
    return spark.read.schema(schema).parquet(folder)
