"""Second-stage rollups: overall results from stored per-class results.

These take per-class rows (typed class summaries or grade counts, possibly
read back from report files) and roll them up per report run, keyed by
``source_file``, or over everything when ``by`` is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.holders import merge_holder_lists
from markbook.functions.numbers import trunc_div
from markbook.operators.joins import join_summary
from markbook.schemas import BAND_COLUMNS


def overall_from_class_summaries(classes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per ``by`` group: class count, average of class averages, and the extremes
    with the holders of every class line at them (a line with no holder still
    takes part)."""
    by = by or []
    summary = classes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.sum(F.col("avg_score").cast("decimal(38,0)")).alias("__avg_sum"),
        F.max("max_score").alias("__top"),
        F.min("min_score").alias("__low"),
    )
    if by:
        rows = join_summary(classes, summary, by)
    else:
        # One group: the summary is a single row, read as scalar values.
        rows = classes.select(
            "*", *[summary.select(c).scalar().alias(c) for c in ("n_classes", "__avg_sum", "__top", "__low")]
        )
    at_top = F.col("max_score") == F.col("__top")
    at_low = F.col("min_score") == F.col("__low")
    return (
        rows.where(at_top | at_low)
        .groupBy(*by, "n_classes", "__avg_sum", "__top", "__low")
        .agg(
            merge_holder_lists(F.collect_list(F.when(at_top, F.col("max_holders")))).alias("max_holders"),
            merge_holder_lists(F.collect_list(F.when(at_low, F.col("min_holders")))).alias("min_holders"),
        )
        .select(
            *by,
            "n_classes",
            trunc_div(F.col("__avg_sum"), F.col("n_classes")).cast("bigint").alias("avg_of_class_avgs"),
            F.col("__top").alias("max_score"),
            "max_holders",
            F.col("__low").alias("min_score"),
            "min_holders",
        )
    )


def overall_from_class_grades(class_grades: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per ``by`` group: number of class lines and the sum of each band's counts."""
    by = by or []
    return class_grades.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_classes"),
        *[F.sum(c).cast("bigint").alias(c) for c in BAND_COLUMNS],
    )


def combine_summaries(partials: DataFrame, by: list[str]) -> DataFrame:
    """Merge partial class summaries (count, sum, extremes and holders over
    parts of the records, such as one file or one day) into one summary per
    ``by`` group, as if computed over all the records at once."""
    summary = partials.groupBy(*by).agg(
        F.sum("n_students").cast("bigint").alias("n_students"),
        F.sum("score_sum").cast("bigint").alias("score_sum"),
        F.max("max_score").alias("__top"),
        F.min("min_score").alias("__low"),
    )
    rows = join_summary(partials.drop("n_students", "score_sum"), summary, by)
    at_top = F.col("max_score") == F.col("__top")
    at_low = F.col("min_score") == F.col("__low")
    return (
        rows.where(at_top | at_low)
        .groupBy(*by, "n_students", "score_sum", "__top", "__low")
        .agg(
            merge_holder_lists(F.collect_list(F.when(at_top, F.col("max_holders")))).alias("max_holders"),
            merge_holder_lists(F.collect_list(F.when(at_low, F.col("min_holders")))).alias("min_holders"),
        )
        .select(
            *by,
            "n_students",
            "score_sum",
            trunc_div(F.col("score_sum"), F.col("n_students")).alias("avg_score"),
            F.col("__top").alias("max_score"),
            "max_holders",
            F.col("__low").alias("min_score"),
            "min_holders",
        )
    )
