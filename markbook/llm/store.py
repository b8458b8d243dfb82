"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from markbook.sources.fs import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the session's shared folder and read it back.

    What follows then starts from files that outlive any executor, and work
    that several later steps need is done once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
