"""Streaming jobs: final results equal the batch answers, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from markbook.plans import stream_queries, stream_queries_sql
from markbook.sources.tables import read_exam_scores, read_score_lines, read_table
from markbook.streaming import extremes, monitor, score_files
from markbook.streaming.sources import exam_score_stream, score_line_stream
from tests.compare import assert_same

NAMES = [
    "stream_ingest_score_files",
    "stream_class_stats",
    "stream_grade_distribution",
    "stream_line_status_counts",
    "stream_daily_class_counts",
    "stream_overall_extremes",
    "stream_latest_scores",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, name):
    df = getattr(stream_queries, name)(spark, sf_mid)
    assert_same(df, sf_mid, getattr(stream_queries_sql, name.upper()))


@pytest.mark.parametrize("name", NAMES)
def test_reads_every_file_of_a_table_folder(spark, sf_small, scratch, name):
    for table in ("score_lines", "exam_scores", "score_feed"):
        read_table(spark, sf_small, table).repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    whole = getattr(stream_queries, name)(spark, scratch)
    assert_same(whole, sf_small, getattr(stream_queries_sql, name.upper()))


def test_replayed_batch_refreshes_classes_that_lost_their_records(spark, scratch, monkeypatch):
    def lines(student, day):
        return spark.sql(f"SELECT '{student} AB 70' AS value, '2024/0001/file1.txt' AS source_file, "
                         f"timestamp'2024-01-{day} 00:00:00' AS file_time")

    score_files.process_batch(spark, lines("201501060101", "01"), scratch, ("stats",), epoch=0)
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise InterruptedError
        stopped.setattr(score_files, "_refresh", stop)
        with pytest.raises(InterruptedError):
            score_files.process_batch(spark, lines("201501060201", "02"), scratch, ("stats",), epoch=1)
    score_files.process_batch(spark, lines("201501060201", "02"), scratch, ("stats",), epoch=1)
    assert [r["class_id"] for r in score_files.class_stats(spark, scratch).collect()] == ["02"]


def _deliveries(spark, base, landing, n=6):
    """Write the score lines as n delivery files in file_time order."""
    lines = read_score_lines(spark, base)
    cuts = lines.select(F.percentile_approx(F.col("file_time").cast("long"),
                                            [i / n for i in range(1, n)]).alias("c")).first()["c"]
    bounds = [None] + list(cuts) + [None]
    paths = []
    for i in range(n):
        part = lines
        t = F.col("file_time").cast("long")
        if bounds[i] is not None:
            part = part.where(t > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(t <= bounds[i + 1])
        path = os.path.join(landing, f"delivery-{i:02d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_score_files_survive_restarts(spark, sf_small, scratch):
    staging = os.path.join(scratch, "deliveries")
    paths = _deliveries(spark, sf_small, staging)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    root = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    for i, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{i:02d}-{f}"))
        if i % 2 == 1:
            # Stop and restart the job every second delivery.
            score_files.run(score_line_stream(spark, landing, max_files=1), root, ckpt, n_buckets=4)
    score_files.run(score_line_stream(spark, landing, max_files=1), root, ckpt, n_buckets=4)
    assert_same(score_files.class_stats(spark, root), sf_small, stream_queries_sql.STREAM_CLASS_STATS)
    assert_same(score_files.grade_rollup(spark, root), sf_small, stream_queries_sql.STREAM_GRADE_DISTRIBUTION)
    assert_same(score_files.landed_rows(spark, root), sf_small, stream_queries_sql.STREAM_INGEST_SCORE_FILES)


def test_status_counts_and_extremes_over_many_batches(spark, sf_small, scratch):
    lines = read_score_lines(spark, sf_small)
    landing = os.path.join(scratch, "lines")
    lines.repartition(5).write.parquet(landing)
    root = os.path.join(scratch, "status")
    monitor.run(score_line_stream(spark, landing, max_files=2), root, os.path.join(scratch, "c1"))
    monitor.run(score_line_stream(spark, landing, max_files=2), root, os.path.join(scratch, "c1"))
    assert_same(monitor.status_counts(spark, root), sf_small, stream_queries_sql.STREAM_LINE_STATUS_COUNTS)

    exams = read_exam_scores(spark, sf_small)
    elanding = os.path.join(scratch, "exams")
    exams.repartition(4).write.parquet(elanding)
    eroot = os.path.join(scratch, "extremes")
    extremes.run(exam_score_stream(spark, elanding, max_files=1), eroot, os.path.join(scratch, "c2"))
    assert_same(extremes.current_extremes(spark, eroot), sf_small, stream_queries_sql.STREAM_OVERALL_EXTREMES)


def test_daily_counts_survive_a_restart(spark, sf_small, scratch):
    from markbook.streaming import daily

    exams = read_exam_scores(spark, sf_small)
    landing = os.path.join(scratch, "exams")
    n = exams.count()
    ordered = exams.withColumn("__pos", F.col("_metadata.row_index"))
    cut = n // 2
    ordered.where(F.col("__pos") < cut).drop("__pos").coalesce(1).write.mode("append").parquet(landing)
    result, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    daily.run(daily.start_running(exam_score_stream(spark, landing, max_files=1), result, ckpt))
    ordered.where(F.col("__pos") >= cut).drop("__pos").coalesce(1).write.mode("append").parquet(landing)
    daily.run(daily.start_running(exam_score_stream(spark, landing, max_files=1), result, ckpt))
    assert_same(daily.read_result(spark, result), sf_small, stream_queries_sql.STREAM_DAILY_CLASS_COUNTS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(stream_queries, name)(spark, odd)
    assert_same(df, odd, getattr(stream_queries_sql, name.upper()))
