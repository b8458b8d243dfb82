"""Averages and extremes with every tied holder, per class and overall.

Input is a DataFrame of score records with at least ``class_id``,
``student_id``, ``name`` and ``score``. Rows with a null score are left out;
all others count, repeats included. A null class is a class of its own, and
keys are compared as stored.

Plan shape: one partially aggregated pass computes count, sum, max and min per
class (only one row per class and task is shuffled, however skewed the
classes). A second pass joins the records to the broadcast class extremes and
keeps only the rows at an extreme, so only holders are shuffled. Nothing is
ranked with a window over a whole class, which would put a large class in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.holders import collect_holders, holder
from markbook.functions.numbers import trunc_div
from markbook.operators.joins import join_summary, sized
from markbook.schemas import CLASS_STATS_COLUMNS

SCORER_COLUMNS = ["class_id", "student_id", "name", "score"]


def counted(scores: DataFrame, score: str = "score") -> DataFrame:
    """The rows that take part in statistics: those with a score."""
    return scores.where(F.col(score).isNotNull())


def _keys(group: str | list[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def class_summary(scores: DataFrame, group: str | list[str] = "class_id") -> DataFrame:
    """Count, sum, truncated average, highest and lowest score per group."""
    return (
        counted(scores)
        .groupBy(*_keys(group))
        .agg(
            F.count(F.lit(1)).alias("n_students"),
            F.sum("score").cast("bigint").alias("score_sum"),
            F.max("score").alias("max_score"),
            F.min("score").alias("min_score"),
        )
        .withColumn("avg_score", trunc_div("score_sum", "n_students"))
    )


def class_average(scores: DataFrame, group: str | list[str] = "class_id") -> DataFrame:
    """Number of scored records, score sum and truncated average per class."""
    return class_summary(scores, group).select(*_keys(group), "n_students", "score_sum", "avg_score")


def _scorers(scores: DataFrame, group: str, extreme: str) -> DataFrame:
    agg = F.max("score") if extreme == "max" else F.min("score")
    ext = counted(scores).groupBy(group).agg(agg.alias("__extreme"))
    rows = join_summary(counted(scores), ext, [group])
    return rows.where(F.col("score") == F.col("__extreme")).drop("__extreme")


def class_top_scorers(scores: DataFrame, group: str = "class_id") -> DataFrame:
    """Every record at its class's highest score, one row per record."""
    return _scorers(scores, group, "max").select(*SCORER_COLUMNS)


def class_bottom_scorers(scores: DataFrame, group: str = "class_id") -> DataFrame:
    """Every record at its class's lowest score, one row per record."""
    return _scorers(scores, group, "min").select(*SCORER_COLUMNS)


def class_stats(scores: DataFrame, group: str | list[str] = "class_id", holder_class: str = "class_id") -> DataFrame:
    """One row per group: count, sum, truncated average, extremes and their holders.

    ``group`` is the grouping column; holders always carry ``holder_class``
    (the record's class), so grouping by file still names each holder's class.
    """
    keys = _keys(group)
    summary = class_summary(scores, keys)
    rows = join_summary(counted(scores), summary, keys)
    at_max = F.col("score") == F.col("max_score")
    at_min = F.col("score") == F.col("min_score")
    hold = holder(holder_class)
    out = (
        rows.where(at_max | at_min)
        .groupBy(*keys, "n_students", "score_sum", "avg_score", "max_score", "min_score")
        .agg(collect_holders(at_max, hold).alias("max_holders"),
             collect_holders(at_min, hold).alias("min_holders"))
    )
    return out.select(*keys, *CLASS_STATS_COLUMNS[1:])


def _global_extremes(scores: DataFrame) -> DataFrame:
    return counted(scores).agg(F.max("score").alias("max_score"), F.min("score").alias("min_score"))


def overall_top_scorers(scores: DataFrame) -> DataFrame:
    """Every record at the highest score of the whole table, with its class."""
    top = _global_extremes(scores).select("max_score").scalar()
    return counted(scores).where(F.col("score") == top).select(*SCORER_COLUMNS)


def overall_bottom_scorers(scores: DataFrame) -> DataFrame:
    """Every record at the lowest score of the whole table, with its class."""
    low = _global_extremes(scores).select("min_score").scalar()
    return counted(scores).where(F.col("score") == low).select(*SCORER_COLUMNS)


def overall_average_of_classes(summary: DataFrame) -> DataFrame:
    """Truncated unweighted mean of the truncated class averages, one row.

    Takes class summaries (``class_summary`` or ``class_stats``); every class
    weighs the same whatever its size. No row when there is no class.
    """
    return (
        summary.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("avg_score").cast("decimal(38,0)")).alias("s"))
        .where(F.col("n") > 0)
        .select(trunc_div(F.col("s"), F.col("n")).cast("bigint").alias("avg_of_class_avgs"))
    )


def overall_average_of_students(scores: DataFrame) -> DataFrame:
    """Mean of all counted scores as a double, one row; none if nothing counts."""
    return (
        counted(scores)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
        .where(F.col("n") > 0)
        .select((F.col("s").cast("double") / F.col("n")).alias("student_avg"))
    )


def overall_from_summaries(summary: DataFrame) -> DataFrame:
    """Roll class summaries up into counts, both averages and the overall extremes."""
    return (
        summary.agg(
            F.count(F.lit(1)).alias("n_classes"),
            F.sum("n_students").cast("bigint").alias("n_students"),
            F.sum(F.col("avg_score").cast("decimal(38,0)")).alias("__avg_sum"),
            F.sum("score_sum").alias("__score_sum"),
            F.max("max_score").alias("max_score"),
            F.min("min_score").alias("min_score"),
        )
        .where(F.col("n_classes") > 0)
        .withColumn("avg_of_class_avgs", trunc_div(F.col("__avg_sum"), F.col("n_classes")).cast("bigint"))
        .withColumn("student_avg", F.col("__score_sum").cast("double") / F.col("n_students"))
    )


def overall_stats(scores: DataFrame, group: str = "class_id") -> DataFrame:
    """One row: class count, record count, both averages, extremes and all their holders."""
    summary = sized(class_summary(scores, group))
    totals = overall_from_summaries(summary)
    top = summary.agg(F.max("max_score")).scalar()
    low = summary.agg(F.min("min_score")).scalar()
    rows = counted(scores)
    holders = rows.where((F.col("score") == top) | (F.col("score") == low)).agg(
        collect_holders(F.col("score") == top).alias("max_holders"),
        collect_holders(F.col("score") == low).alias("min_holders"),
    )
    # The small totals join the row of holders, which never leaves the executors.
    all_classes = totals.select(F.struct("*")).scalar()
    return holders.where(all_classes.isNotNull()).select(
        *[all_classes[c].alias(c) for c in ("n_classes", "n_students", "avg_of_class_avgs", "student_avg", "max_score")],
        "max_holders", all_classes["min_score"].alias("min_score"), "min_holders",
    )
