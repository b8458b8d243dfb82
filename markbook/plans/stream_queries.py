"""The streaming jobs run over the tables of a data folder.

Each query streams its table's file(s) from the data folder with an
available-now trigger into new folders under the session's shared checkpoint
folder (results and streaming checkpoints), then returns the maintained
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.sources.fs import fresh_dir, is_folder
from markbook.sources.tables import table_path
from markbook.streaming import daily, extremes, latest, monitor, score_files
from markbook.streaming.sources import exam_score_stream, score_feed_stream, score_line_stream


def _place(spark: SparkSession, base: str, table: str) -> tuple[str, str | None]:
    """The folder to stream a table from, and the file's name if the table is a single file."""
    path = table_path(base, table)
    return (path, None) if is_folder(spark, path) else (base, f"{table}.parquet")


def _score_lines(spark: SparkSession, base: str) -> DataFrame:
    return score_line_stream(spark, *_place(spark, base, "score_lines"))


def _exam_scores(spark: SparkSession, base: str) -> DataFrame:
    return exam_score_stream(spark, *_place(spark, base, "exam_scores"))


def stream_ingest_score_files(spark: SparkSession, base: str) -> DataFrame:
    """Land arriving score files into the class-partitioned table; its rows."""
    root = fresh_dir(spark, "stream-ingest")
    score_files.run(_score_lines(spark, base), root, f"{root}/_checkpoint", outputs=("rows",))
    return score_files.landed_rows(spark, root)


def stream_class_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-class statistics kept up to date as score files arrive."""
    root = fresh_dir(spark, "stream-class-stats")
    score_files.run(_score_lines(spark, base), root, f"{root}/_checkpoint", outputs=("stats",))
    return score_files.class_stats(spark, root)


def stream_grade_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Per-class band counts and their total kept up to date as score files arrive."""
    root = fresh_dir(spark, "stream-grades")
    score_files.run(_score_lines(spark, base), root, f"{root}/_checkpoint", outputs=("grades",))
    return score_files.grade_rollup(spark, root)


def stream_line_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running line counts per status over every delivered copy."""
    root = fresh_dir(spark, "stream-status")
    monitor.run(_score_lines(spark, base), root, f"{root}/_checkpoint")
    return monitor.status_counts(spark, root)


def stream_daily_class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running daily per-class record counts, late records added to their day."""
    root = fresh_dir(spark, "stream-daily")
    daily.run(daily.start_running(_exam_scores(spark, base), f"{root}/counts", f"{root}/_checkpoint"))
    return daily.read_result(spark, f"{root}/counts")


def stream_overall_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Holders of the overall highest and lowest scores over the record stream."""
    root = fresh_dir(spark, "stream-extremes")
    extremes.run(_exam_scores(spark, base), root, f"{root}/_checkpoint")
    return extremes.current_extremes(spark, root)


def stream_latest_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each student's latest score over the feed of exam rooms, whenever its record arrived."""
    root = fresh_dir(spark, "stream-latest")
    latest.run(score_feed_stream(spark, *_place(spark, base, "score_feed")), root, f"{root}/_checkpoint")
    return latest.current_scores(spark, root)
