"""Places of students in rank lists.

A record's place depends only on how many records have a higher score, so places
are worked out on the number of records per class and score. The records
themselves are never sorted, and are read again only to get their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.operators.joins import join_summary, sized


def _before(order: str, *partition: str) -> Column:
    """Number of records in the rows before this one, from the highest ``order`` down."""
    rows = Window.partitionBy(*partition).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(rows), F.lit(0))


def _overall_ranks(counts: DataFrame) -> DataFrame:
    """Place of each score among all records: places of score ranges, then within each range.

    There are at most 65,536 ranges of 65,536 scores, so no task orders more rows than that.
    """
    scores = counts.groupBy("score").agg(F.sum("n").alias("n")).withColumn("range", F.shiftright("score", 16))
    ranges = scores.groupBy("range").agg(F.sum("n").alias("n")).select("range", _before("range").alias("above"))
    return scores.join(ranges, "range").select(
        "score", (1 + F.col("above") + _before("score", "range")).alias("overall_rank")
    )


def student_rankings(records: DataFrame) -> DataFrame:
    """Every scored record with its place in its class and over all classes.

    Tied records share a place, and the places they take up are skipped: 1, 2, 2, 4.
    ``class_size`` is the number of records of the class. Repeated records count
    each time, records without a class form a class of their own, and those
    without a score are left out.
    """
    records = records.where("score IS NOT NULL").select("student_id", "name", "score", "class_id")
    counts = sized(records.groupBy("class_id", "score").agg(F.count("*").alias("n")))
    places = counts.select(
        "class_id", "score",
        (1 + _before("score", "class_id")).alias("class_rank"),
        F.sum("n").over(Window.partitionBy("class_id")).alias("class_size"),
    ).join(_overall_ranks(counts), "score")
    return join_summary(records, places, ["class_id", "score"])
