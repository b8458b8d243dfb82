"""Queries over the raw ``score_lines`` table of a data folder.

``score_lines`` holds every delivered copy of every score file; unless a query
says otherwise, only the current copy of each file name counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import audit, disclosure, grades, history, matching, rankings, records, stats
from markbook.plans import refile
from markbook.sources.fs import fresh_dir
from markbook.sources.tables import read_exam_scores, read_score_lines, read_table


def _current(spark: SparkSession, base: str) -> DataFrame:
    return records.current_copies(read_score_lines(spark, base))


def _records(spark: SparkSession, base: str) -> DataFrame:
    return records.derive_class_id(records.parse_scores(_current(spark, base)))


def scan_score_files(spark: SparkSession, base: str) -> DataFrame:
    """Every line of the current copy of each file, as stored, with its file."""
    return _current(spark, base).select("value", "source_file")


def validate_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every current line with its cleaned text and status."""
    return records.validate_scores(_current(spark, base)).select("source_file", "line", "status")


def parse_scores(spark: SparkSession, base: str) -> DataFrame:
    """Current lines split into id, name and score; unparsable lines dropped."""
    return records.parse_scores(_current(spark, base)).select("student_id", "name", "score", "source_file")


def derive_class_id(spark: SparkSession, base: str) -> DataFrame:
    """Parsed records with the class cut from their id."""
    return _records(spark, base).select("student_id", "name", "score", "class_id")


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write current lines that would stop a strict job to a quarantine folder; these lines, with file and status."""
    found, out = records.quarantine_bad_lines(_current(spark, base)), fresh_dir(spark, "quarantined-lines")
    found.write.parquet(out)
    return spark.read.schema(found.schema).parquet(out)


def line_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Lines per status in each current file."""
    return audit.line_status_summary(_current(spark, base))


def misfiled_records(spark: SparkSession, base: str) -> DataFrame:
    """Records filed under another class's file."""
    return audit.misfiled_records(_records(spark, base))


def duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    """Student ids with two or more records."""
    return audit.duplicate_records(records.parse_scores(_current(spark, base)))


def file_redelivery_changes(spark: SparkSession, base: str) -> DataFrame:
    """Lines added or removed by each re-delivered copy of a file."""
    return audit.file_redelivery_changes(read_score_lines(spark, base))


def class_stats_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Per-class summaries with tied holders, from the score files."""
    return stats.class_stats(_records(spark, base))


def overall_stats_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Overall summary with tied holders, from the score files."""
    return stats.overall_stats(_records(spark, base))


def grade_distribution_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Band counts per class plus a total row, from the score files."""
    return grades.grade_distribution_rollup(_records(spark, base))


def class_stats_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per-file summaries with tied holders (holders keep their class)."""
    return stats.class_stats(_records(spark, base), group="source_file", holder_class="class_id")


def grade_distribution_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Band counts per delivered file."""
    return grades.class_grade_distribution(_records(spark, base), group="source_file")


def student_rankings(spark: SparkSession, base: str) -> DataFrame:
    """Every record's place in its class and over all classes, ties sharing a place."""
    return rankings.student_rankings(_records(spark, base))


def score_changes_between_copies(spark: SparkSession, base: str) -> DataFrame:
    """Students whose scores changed between consecutive copies of a file."""
    return audit.score_changes_between_copies(read_score_lines(spark, base))


def class_stats_by_unit(spark: SparkSession, base: str) -> DataFrame:
    """Class statistics per year and unit of the score files' folders."""
    return audit.class_stats_by_unit(_records(spark, base))


def class_stats_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Class statistics as they stood at every midnight, by the copies delivered until then."""
    return history.class_stats_as_of(read_score_lines(spark, base))


def delivery_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of file deliveries at most 30 minutes apart, with their files and lines."""
    return history.delivery_sessions(read_score_lines(spark, base))


def class_average_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Periods of steady average score of each class, by the delivery day of its records."""
    return history.class_average_shifts(records.records_from_lines(read_score_lines(spark, base)))


def misspelt_students(spark: SparkSession, base: str) -> DataFrame:
    """Students probably entered twice: ids that differ in a digit, names that differ by one or two edits."""
    return matching.misspelt_students(records.parse_scores(_current(spark, base)))


def shared_students(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of students that each pair of units has in common."""
    return matching.shared_students(records.parse_scores(_current(spark, base)))


def ranking_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Kendall's tau between each re-delivered copy of a file and the copy before it."""
    return matching.ranking_agreement(read_score_lines(spark, base))


def publishable_grades(spark: SparkSession, base: str) -> DataFrame:
    """Grade counts of every cohort's classes, with small counts hidden so that totals do not reveal them."""
    return disclosure.publishable_grades(_records(spark, base))


def refile_score_records(spark: SparkSession, base: str) -> DataFrame:
    """Write each record to the file of its own class; the lines of the written files."""
    return refile.refile_records(spark, _current(spark, base), fresh_dir(spark, "refiled-scores"))


def reconcile_score_sources(spark: SparkSession, base: str) -> DataFrame:
    """Students whose scores differ between score files, exam system and exam-room feed, or who lack in one."""
    return audit.reconcile_scores(
        file_scores=records.parse_scores(_current(spark, base)), exam_scores=read_exam_scores(spark, base),
        feed_scores=read_table(spark, base, "score_feed"),
    )
