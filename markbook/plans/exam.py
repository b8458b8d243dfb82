"""Queries over the typed ``exam_scores`` table of a data folder.

Each function takes a Spark session and the folder holding the tables, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.operators import estimates, grades, records, stats
from markbook.sources.tables import read_exam_scores


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return read_exam_scores(spark, base).select("student_id", "name", "score", "class_id")


def class_average(spark: SparkSession, base: str) -> DataFrame:
    """Scored students, score sum and truncated average per class."""
    return stats.class_average(_scores(spark, base))


def class_top_scorers(spark: SparkSession, base: str) -> DataFrame:
    """Every student at the highest score of their class."""
    return stats.class_top_scorers(_scores(spark, base))


def class_bottom_scorers(spark: SparkSession, base: str) -> DataFrame:
    """Every student at the lowest score of their class."""
    return stats.class_bottom_scorers(_scores(spark, base))


def class_stats(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per class with the holders of both extremes."""
    return stats.class_stats(_scores(spark, base))


def overall_top_scorers(spark: SparkSession, base: str) -> DataFrame:
    """Every student at the highest score of all classes."""
    return stats.overall_top_scorers(_scores(spark, base))


def overall_bottom_scorers(spark: SparkSession, base: str) -> DataFrame:
    """Every student at the lowest score of all classes."""
    return stats.overall_bottom_scorers(_scores(spark, base))


def overall_average_of_classes(spark: SparkSession, base: str) -> DataFrame:
    """The overall average as the original report prints it (mean of class means)."""
    return stats.overall_average_of_classes(stats.class_summary(_scores(spark, base)))


def overall_average_of_students(spark: SparkSession, base: str) -> DataFrame:
    """The true mean over all scored records."""
    return stats.overall_average_of_students(_scores(spark, base))


def overall_stats(spark: SparkSession, base: str) -> DataFrame:
    """Counts, both averages and the holders of the overall extremes, one row."""
    return stats.overall_stats(_scores(spark, base))


def class_grade_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Head count per grade band for each class."""
    return grades.class_grade_distribution(_scores(spark, base))


def overall_grade_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Head count per grade band over all classes."""
    return grades.overall_grade_distribution(_scores(spark, base))


def assign_grade_band(spark: SparkSession, base: str) -> DataFrame:
    """Every record with its grade band."""
    return records.assign_grade_band(read_exam_scores(spark, base))


def reported_scores(spark: SparkSession, base: str) -> DataFrame:
    """The records that can appear in a text report: scored and with a class."""
    return _scores(spark, base).where(F.col("class_id").isNotNull() & F.col("score").isNotNull())


def approx_class_median(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median score per class, with its exact record count."""
    return estimates.approx_class_median(_scores(spark, base))


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate score deciles over all records."""
    return estimates.approx_score_quantiles(_scores(spark, base))


def approx_distinct_students(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct student ids per class, with exact row counts."""
    return estimates.approx_distinct_students(read_exam_scores(spark, base))


def approx_frequent_names(spark: SparkSession, base: str) -> DataFrame:
    """Names carried by at least a thousandth of the named records."""
    return estimates.frequent_names(read_exam_scores(spark, base))


def sampled_class_average(spark: SparkSession, base: str) -> DataFrame:
    """Class averages estimated from a reproducible tenth of the records."""
    return estimates.sampled_class_average(read_exam_scores(spark, base))


def trimmed_class_mean(spark: SparkSession, base: str) -> DataFrame:
    """Class means after iterative three-sigma clipping of outlying scores."""
    return estimates.trimmed_class_mean(_scores(spark, base))
