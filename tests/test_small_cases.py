"""Audits, report summaries and streams on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from markbook.operators import audit, rankings, records, rollups
from markbook.plans import ingest
from markbook.sources import partitioned, reports
from markbook.streaming import daily, extremes, monitor
from markbook.streaming.sources import exam_score_stream, score_line_stream

# Two deliveries of one file and one of another; the students are made up.
LINES = [
    ("201501060101 ANN 70", "2015/0106/file1.txt", "2024-01-01"),
    ("201501060102 BOB 55", "2015/0106/file1.txt", "2024-01-01"),
    ("201501060102 BOB 55", "2015/0106/file1.txt", "2024-01-01"),
    ("201501060101 ANN 75", "2015/0106/file1.txt", "2024-01-02"),
    ("201501060102 BOB 55", "2015/0106/file1.txt", "2024-01-02"),
    ("", "2015/0106/file1.txt", "2024-01-02"),
    ("201501060201 CAT 90", "2015/0106/file2.txt", "2024-01-01"),
    ("201501060101 ANN 75", "2015/0106/file2.txt", "2024-01-01"),
    ("201501060202 DAN", "2015/0106/file2.txt", "2024-01-01"),
]
FILE_1, FILE_2 = "2015/0106/file1.txt", "2015/0106/file2.txt"


@pytest.fixture(scope="module")
def lines(spark):
    rows = spark.createDataFrame(LINES, "value string, source_file string, file_time string")
    return rows.withColumn("file_time", rows["file_time"].cast("timestamp"))


@pytest.fixture(scope="module")
def parsed(lines):
    return records.derive_class_id(records.parse_scores(records.current_copies(lines)))


def found(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_changes_between_copies(lines):
    assert found(audit.file_redelivery_changes(lines), "source_file", "value", "n_before", "n_after") == [
        (FILE_1, "", 0, 1),
        (FILE_1, "201501060101 ANN 70", 1, 0),
        (FILE_1, "201501060101 ANN 75", 0, 1),
        (FILE_1, "201501060102 BOB 55", 2, 1),
    ]
    assert found(audit.score_changes_between_copies(lines), "student_id", "scores_before", "scores_after") == [
        ("201501060101", [70], [75]),
        ("201501060102", [55, 55], [55]),
    ]


def test_line_audits(lines, parsed):
    assert found(audit.line_status_summary(records.current_copies(lines))) == [
        (FILE_1, "blank", 1), (FILE_1, "ok", 2), (FILE_2, "missing_field", 1), (FILE_2, "ok", 2),
    ]
    assert found(audit.duplicate_records(parsed)) == [("201501060101", 2, 1, 2)]
    assert found(audit.class_stats_by_unit(parsed)) == [
        ("2015", "0106", "01", 3, 205, 68, 75, 55), ("2015", "0106", "02", 1, 90, 90, 90, 90),
    ]


def test_rankings_share_places_and_skip_them(parsed):
    assert found(rankings.student_rankings(parsed), "student_id", "class_rank", "class_size", "overall_rank") == [
        ("201501060101", 1, 3, 2), ("201501060101", 1, 3, 2), ("201501060102", 3, 3, 4), ("201501060201", 1, 1, 1),
    ]


def test_rankings_of_extreme_scores_and_missing_classes(spark):
    rows = spark.createDataFrame(
        [("a", "A", 2**31 - 1, None), ("b", "B", -(2**31), None), ("c", "C", 0, "01"), ("d", "D", -1, "01"), ("e", "E", None, "01")],
        "student_id string, name string, score int, class_id string",
    )
    assert found(rankings.student_rankings(rows), "student_id", "class_rank", "class_size", "overall_rank") == [
        ("a", 1, 2, 1), ("b", 2, 2, 4), ("c", 1, 2, 2), ("d", 2, 2, 3),
    ]
    assert found(rankings.student_rankings(rows.limit(0))) == []


def test_overall_results_of_archived_reports(spark):
    stats = spark.createDataFrame(
        [("01\tclass01,max:201501060101 ANN:90,min:201501060102 BOB:40,avg:61", "run1"),
         ("02\tclass02,max:201501060201 CAT|201501060202 DAN:90,min:201501060203 EVE:50,avg:70", "run1")],
        "value string, source_file string",
    )
    overall = rollups.overall_from_class_summaries(reports.read_class_stats_report(stats), ["source_file"]).first()
    assert (overall["max_score"], overall["min_score"], overall["avg_of_class_avgs"]) == (90, 40, 65)
    assert [h["student_id"] for h in overall["max_holders"]] == ["201501060101", "201501060201", "201501060202"]
    assert [h["student_id"] for h in overall["min_holders"]] == ["201501060102"]
    grades = spark.createDataFrame(
        [("01\tExcellent : 1,Good:2,Medium:3,Passing:4,Failed:5", "run1"),
         ("02\tExcellent : 10,Good:0,Medium:0,Passing:0,Failed:1", "run1")],
        "value string, source_file string",
    )
    total = rollups.overall_from_class_grades(reports.read_class_grades_report(grades), ["source_file"]).first().asDict()
    assert [v for v in total.values() if isinstance(v, int)][-5:] == [11, 2, 3, 4, 6]


def scores(spark, folder, *rows):
    data = spark.createDataFrame(rows, "student_id string, score int, class_id string, at string")
    data.selectExpr("student_id", "upper(student_id) AS name", "score", "class_id", "cast(at AS timestamp) AS recorded_at").coalesce(
        1).write.mode("append").parquet(folder)


def test_streams_of_scores(spark, scratch):
    landing = f"{scratch}/landing"
    for rows in ([("a", 50, "01", "2024-01-01"), ("b", 90, "01", "2024-01-01")], [("c", 90, "02", "2024-01-02")],
                 [("d", None, "02", "2024-01-01")], [("e", 40, "02", "2024-01-01")]):
        scores(spark, landing, *rows)
    extremes.run(exam_score_stream(spark, landing, max_files=1), f"{scratch}/extremes", f"{scratch}/check1")
    assert found(extremes.current_extremes(spark, f"{scratch}/extremes"), "extreme", "student_id", "score") == [
        ("max", "b", 90), ("max", "c", 90), ("min", "e", 40),
    ]
    daily.run(daily.start_running(exam_score_stream(spark, landing), f"{scratch}/daily", f"{scratch}/check2"))
    assert found(daily.read_result(spark, f"{scratch}/daily")) == [
        (date(2024, 1, 1), "01", 2, 2, 0), (date(2024, 1, 1), "02", 2, 1, 1), (date(2024, 1, 2), "02", 1, 1, 0),
    ]


def test_watermark_drops_records_of_closed_days(spark, scratch):
    landing, counts, check = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/check"
    # the last record belongs to a day that closed when those of 10 January came
    for rows in ([("a", 50, "01", "2024-01-01")], [("b", 50, "01", "2024-01-10")], [("c", 50, "01", "2024-01-01")],
                 [("d", 50, "01", "2024-01-20")]):
        scores(spark, landing, *rows)
        daily.run(daily.start_watermarked(exam_score_stream(spark, landing), counts, check))
    assert found(daily.read_result(spark, counts)) == [
        (date(2024, 1, 1), "01", 1, 1, 0), (date(2024, 1, 10), "01", 1, 1, 0),
    ]


def test_line_status_stream_counts_every_copy(spark, lines, scratch):
    lines.write.parquet(f"{scratch}/lines")
    monitor.run(score_line_stream(spark, f"{scratch}/lines"), f"{scratch}/status", f"{scratch}/check")
    assert found(monitor.status_counts(spark, f"{scratch}/status")) == [
        ("blank", 1, 1), ("missing_field", 1, 1), ("ok", 7, 3),
    ]


def test_load_finishes_an_interrupted_replacement(spark, scratch, monkeypatch):
    def delivery(*rows):
        data = spark.createDataFrame(rows, "value string, source_file string, day string")
        return data.selectExpr("value", "source_file", "cast(day AS timestamp) AS file_time")

    table = f"{scratch}/table"
    ingest.load_score_lines(spark, delivery(("201501060101 ANN 70", "x/file1.txt", "2024-01-01"),
                                            ("201501060102 BOB 60", "x/file2.txt", "2024-01-01")), table, n_buckets=1)
    again = delivery(("201501060101 ANN 75", "x/file1.txt", "2024-01-02"))

    def lose_partitions(rows, folder, partitions):
        # stops after the old files are gone and before the new ones are there
        rows.limit(0).drop(*partitions).write.mode("overwrite").parquet(f"{folder}/class_id=01/file_bucket=0")
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(partitioned, "write_partitions", lose_partitions)
        with pytest.raises(InterruptedError):
            ingest.load_score_lines(spark, again, table)
    assert found(ingest.landed_rows(spark, table)) == []
    for _ in range(2):
        ingest.load_score_lines(spark, again, table)
        assert found(ingest.landed_rows(spark, table), "student_id", "score") == [("201501060101", 75), ("201501060102", 60)]


def test_duplicate_records_drop_single_ids_before_they_count_distinct_values(spark):
    rows = [("a", 1, "x"), ("a", None, "y"), ("a", 1, "y"), ("b", 2, "x"), (None, 3, "x"), (None, 4, "x")]
    found = audit.duplicate_records(spark.createDataFrame(rows, "student_id string, score int, source_file string"))
    assert {tuple(r) for r in found.collect()} == {("a", 3, 1, 2), (None, 2, 2, 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Expand") < plan.find("Repartition")
