"""Queries over archived report files (``class_reports``, ``grade_reports``)
and the report layouts over ``exam_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.text import strip_bom
from markbook.operators import grades, reports, rollups, stats
from markbook.plans.exam import reported_scores
from markbook.sources import files
from markbook.sources import reports as report_files
from markbook.sources.fs import fresh_dir
from markbook.sources.tables import read_table


def read_class_stats_report(spark: SparkSession, base: str) -> DataFrame:
    """Typed class summaries from the archived class statistics reports."""
    return report_files.read_class_stats_report(read_table(spark, base, "class_reports"))


def read_class_grades_report(spark: SparkSession, base: str) -> DataFrame:
    """Band counts per class from the archived grade reports."""
    return report_files.read_class_grades_report(read_table(spark, base, "grade_reports"))


def order_report(spark: SparkSession, base: str) -> DataFrame:
    """Write each archived class report as one file in byte order of its class keys; the lines of the files."""
    out = fresh_dir(spark, "ordered-reports")
    write_ordered_reports(spark, read_table(spark, base, "class_reports"), out)
    return files.read_numbered_reports(spark, out)


def overall_stats_from_reports(spark: SparkSession, base: str) -> DataFrame:
    """Overall summary with tied holders per archived class report file.

    Each run's overall report is written too, and lines that do not parse are set aside.
    """
    out = fresh_dir(spark, "overall-statistics")
    return write_overall_stats_of_runs(spark, read_table(spark, base, "class_reports"), out)


def overall_grades_from_reports(spark: SparkSession, base: str) -> DataFrame:
    """Band totals per archived grade report file.

    Each run's overall report is written too, and lines that do not parse are set aside.
    """
    out = fresh_dir(spark, "overall-grades")
    return write_overall_grades_of_runs(spark, read_table(spark, base, "grade_reports"), out)


def format_class_stats(spark: SparkSession, base: str) -> DataFrame:
    """The class statistics report lines over the exam scores."""
    report = reports.class_stats_report(stats.class_stats(reported_scores(spark, base)))
    return reports.numbered_class_lines(report)


def format_overall_stats(spark: SparkSession, base: str) -> DataFrame:
    """The five lines of the overall statistics report over the exam scores."""
    overall = stats.overall_stats(reported_scores(spark, base))
    return reports.numbered_lines(overall, reports.overall_stats_lines(overall))


def format_class_grades(spark: SparkSession, base: str) -> DataFrame:
    """The class grade report lines over the exam scores."""
    report = reports.class_grades_report(grades.class_grade_distribution(reported_scores(spark, base)))
    return reports.numbered_class_lines(report)


def format_overall_grades(spark: SparkSession, base: str) -> DataFrame:
    """The seven lines of the overall grade report over the exam scores."""
    overall = grades.overall_grade_distribution(reported_scores(spark, base))
    return reports.numbered_lines(overall, reports.overall_grades_lines(overall))


def write_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the class grade report to a new folder and read its lines back."""
    report = reports.class_grades_report(grades.class_grade_distribution(reported_scores(spark, base)))
    out = fresh_dir(spark, "class-grades-report")
    files.write_report(report, out)
    return files.read_written_lines(spark, out).select("line")


def _write_runs(spark: SparkSession, overall: DataFrame, report_lines, rejected: DataFrame, out: str) -> DataFrame:
    """Write overall summaries, their reports (one file per run) and rejected lines; the summaries as written."""
    overall.write.parquet(f"{out}/summaries")
    written = spark.read.schema(overall.schema).parquet(f"{out}/summaries")
    lines = reports.numbered_lines(written, report_lines(written), keys=["source_file"])
    files.write_numbered_reports(lines, f"{out}/reports")
    rejected.write.parquet(f"{out}/rejected")
    return written


def write_overall_stats_of_runs(spark: SparkSession, class_reports: DataFrame, out: str) -> DataFrame:
    """Second stage of the statistics job over archived runs.

    Writes under ``out`` the typed ``summaries``, every run's overall report (``reports``, one
    file per run) and the lines that do not parse (``rejected``). Returns the summaries.
    """
    overall = rollups.overall_from_class_summaries(report_files.read_class_stats_report(class_reports), ["source_file"])
    return _write_runs(spark, overall, reports.overall_stats_lines, report_files.rejected_class_stats_lines(class_reports), out)


def write_overall_grades_of_runs(spark: SparkSession, grade_reports: DataFrame, out: str) -> DataFrame:
    """Second stage of the grade distribution job over archived runs; writes what
    :func:`write_overall_stats_of_runs` writes."""
    overall = rollups.overall_from_class_grades(report_files.read_class_grades_report(grade_reports), ["source_file"])
    return _write_runs(spark, overall, reports.overall_grades_lines, report_files.rejected_class_grades_lines(grade_reports), out)


def write_ordered_reports(spark: SparkSession, class_reports: DataFrame, out: str) -> None:
    """Write each archived class report again as one file in key order."""
    lines = class_reports.select("source_file", strip_bom(F.col("value")).alias("line")).where(F.col("line") != "")
    files.write_numbered_reports(reports.order_report(lines), out)
