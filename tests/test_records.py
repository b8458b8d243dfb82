"""Line statuses and parsing on hand-written lines, and the edge cases of the
statistics: truncation, ties, duplicates, out-of-range and very large scores,
empty input, misfiled records and report round trips."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from markbook.operators import audit, records, reports, stats
from markbook.sources import reports as report_files
from markbook.sources.tables import read_score_lines

# Made-up lines, each with the status it must get.
STATUS_CASES = [
    ("201501060101 AB 90", "ok"),
    ("  201501060101   AB  90 ", "ok"),
    ("201501060101 AB 90 extra", "ok"),
    ("201501060101 AB +7", "ok"),
    ("201501060101 AB 007", "ok"),
    ("ABCDEFGHXY AB 5", "ok"),
    ("201501060101 张三 88", "ok"),
    ("201501060101 AB 105", "out_of_range"),
    ("201501060101 AB -5", "out_of_range"),
    ("201501060101 A,B 50", "reserved_char"),
    ("201501060101 A:B 50", "reserved_char"),
    ("201501060101 A|B 50", "reserved_char"),
    ("", "blank"),
    ("   ", "missing_field"),
    ("201501060101 AB", "missing_field"),
    ("201501060101\tAB\t90", "missing_field"),
    ("201501060 AB 90", "short_id"),
    ("201501060101 AB 9.5", "bad_score"),
    ("201501060101 AB 90\t", "bad_score"),
    ("201501060101 Ann Lee 90", "bad_score"),
    ("201501060101 AB 2147483648", "bad_score"),
    ("201501060101 AB 2147483647", "out_of_range"),
    ("201501060101 AB \uff19\uff10", "bad_score"),
    ("\ufeff201501060101 AB 90", "ok"),
    ("201501060101 AB 90\r", "ok"),
    ("201501060101 AB 90\r\r", "bad_score"),
    ("201501060101\u00a0AB 90", "missing_field"),
]

T0 = dt.datetime(2024, 1, 8)


def _lines(spark, values, source="2024/0001/file1.txt"):
    return spark.createDataFrame([(v, source, T0) for v in values],
                                 "value string, source_file string, file_time timestamp")


def test_statuses(spark):
    df = records.validate_scores(_lines(spark, [v for v, _ in STATUS_CASES]))
    got = [(r["value"], r["status"]) for r in df.collect()]
    assert sorted(got) == sorted(STATUS_CASES)


def test_parse_keeps_text_and_reads_signed_scores(spark):
    df = records.parse_scores(_lines(spark, ["201501060101 AB +7", "201501060102 Éa 007", "201501060103 AB -5",
                                             "201501060104 A,B 50", "bad line"]))
    got = sorted(tuple(r)[:3] for r in df.collect())
    assert got == [("201501060101", "AB", 7), ("201501060102", "Éa", 7), ("201501060103", "AB", -5),
                   ("201501060104", "A,B", 50)]


def test_strict_parse_fails_on_a_bad_line(spark):
    df = records.parse_scores(_lines(spark, ["201501060101 AB 90", "201501060101 AB"]), on_error="fail")
    with pytest.raises(Exception):
        df.collect()


def test_current_copy_wins(spark):
    old = [("201501060101 AB 10", "f/file1.txt", T0), ("201501060102 CD 20", "f/file1.txt", T0)]
    new = [("201501060101 AB 30", "f/file1.txt", T0 + dt.timedelta(days=1))]
    lines = spark.createDataFrame(old + new, "value string, source_file string, file_time timestamp")
    assert [r["value"] for r in records.current_copies(lines).collect()] == ["201501060101 AB 30"]


def test_class_comes_from_the_id_not_the_file(spark):
    recs = records.derive_class_id(records.parse_scores(_lines(spark, ["201501060201 AB 90", "ABCDEFGHb7 CD 1"])))
    assert sorted(r["class_id"] for r in recs.collect()) == ["02", "b7"]
    mis = audit.misfiled_records(recs).collect()
    assert sorted((r["class_id"], r["file_class"]) for r in mis) == [("02", 1), ("b7", 1)]


def _scores(spark, rows):
    return spark.createDataFrame(rows, "student_id string, name string, score int, class_id string")


def test_duplicates_are_listed_twice(spark):
    df = _scores(spark, [("a", "A", 90, "01"), ("a", "A", 90, "01"), ("b", "B", 10, "01")])
    row = stats.class_stats(df).first()
    assert row["n_students"] == 3
    assert [h["student_id"] for h in row["max_holders"]] == ["a", "a"]


def test_all_zero_has_no_stray_separator(spark):
    df = _scores(spark, [("a", "A", 0, "01"), ("b", "B", 0, "02")])
    overall = stats.overall_stats(df)
    lines = reports.numbered_lines(overall, reports.overall_stats_lines(overall)).collect()
    text = {r["line_no"]: r["line"] for r in lines}
    assert text[3] == "max info : a A | b B , and their score is : 0"
    assert text[4] == "min info : a A | b B , and their score is : 0"


def test_null_class_is_its_own_class_and_null_score_is_left_out(spark):
    df = _scores(spark, [("a", "A", 50, None), ("b", "B", None, None), ("c", None, 70, "")])
    got = {r["class_id"]: r for r in stats.class_stats(df).collect()}
    assert set(got) == {None, ""}
    assert got[None]["n_students"] == 1
    assert got[""]["max_holders"][0]["name"] is None


def test_class_report_round_trip_and_delimiters(spark):
    df = _scores(spark, [("201501060101", "AB", 90, "01"), ("201501060102", "CD", 90, "01"),
                         ("201501060201", "E,F", 10, "02")])
    report = reports.class_stats_report(stats.class_stats(df))
    lines = report.select(reports.report_line(report).alias("value"), F.lit("r").alias("source_file"))
    back = {r["class_id"]: r for r in report_files.read_class_stats_report(lines).collect()}
    # The line whose holder has a ',' in its name cannot be read back; it is set aside.
    assert set(back) == {"01"}
    assert [h["student_id"] for h in back["01"]["max_holders"]] == ["201501060101", "201501060102"]
    rejected = report_files.rejected_class_stats_lines(lines).collect()
    assert [r["line"].split("\t")[0] for r in rejected] == ["02"]


def test_grade_report_reader_trims_spaces_only(spark):
    lines = spark.createDataFrame([("01\tExcellent :  1 ,Good:2,Medium:3,Passing:4,Failed:5", "r"),
                                   ("02\tExcellent :\t1,Good:2,Medium:3,Passing:4,Failed:5", "r"),
                                   ("03\tExcellent : 1,Good:2,Medium:3,Passing:4", "r")],
                                  "value string, source_file string")
    got = [r["class_id"] for r in report_files.read_class_grades_report(lines).collect()]
    assert got == ["01"]


def test_grade_report_lines_are_split_once(spark):
    lines = spark.createDataFrame([("01\tExcellent : 1,Good:2,Medium:3,Passing:4,Failed:5", "r")], "value string, source_file string")
    for found in (report_files.read_class_grades_report(lines), report_files.rejected_class_grades_lines(lines)):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_partial_aggregation_before_the_shuffle(spark, sf_small):
    from markbook.plans import exam

    text = exam.class_average(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in text and "partial_count" in text


def test_no_window_over_records_for_extremes(spark, sf_small):
    from markbook.plans import exam

    for name in ("class_top_scorers", "class_bottom_scorers", "class_stats", "overall_stats"):
        plan = getattr(exam, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan, name


def test_current_copies_of_many_files_sort_no_lines(spark):
    n = 100_001
    copy = F.explode(F.array(F.lit("2024-01-01"), F.lit("2024-01-02"))).alias("day")
    lines = spark.range(n).select(F.col("id").cast("string").alias("source_file"), copy).select(
        F.concat("source_file", F.lit(" "), "day").alias("value"), "source_file", F.col("day").cast("timestamp").alias("file_time"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = records.current_copies(lines)
        assert "Sort" not in current._jdf.queryExecution().executedPlan().toString()
        days = current.groupBy(F.substring_index("value", " ", -1).alias("day")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [tuple(r) for r in days] == [("2024-01-02", n)]


def test_current_copies_of_many_files_gather_no_lines_for_many_partitions(spark):
    """Over 200 partitions, a task would hold all its lines in memory before it writes them."""
    n = 100_001
    name = F.when(F.col("id") > 0, F.col("id").cast("string"))  # one file without a name
    copy = F.explode(F.array(F.lit("2024-01-01"), F.lit("2024-01-02"))).alias("day")
    lines = spark.range(n).select(name.alias("source_file"), copy).select(
        F.concat(F.lit("line "), "day").alias("value"), "source_file", F.col("day").cast("timestamp").alias("file_time"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "201"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        current = records.current_copies(lines)
        plan = current._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
        join = plan.split("InMemoryRelation")[0]
        assert re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", join) == ["200", "200"]
        days = current.groupBy("value").agg(F.count("*"), F.count_if(F.col("source_file").isNull())).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [tuple(r) for r in days] == [("line 2024-01-02", n, 1)]


def test_small_scans_are_spread_without_sorting(spark, scratch):
    rows = [(f"line {i % 3}", "2015/0106/file1.txt") for i in range(4000)]
    lines = spark.createDataFrame(rows, "value string, source_file string").withColumn("file_time", F.lit(None).cast("timestamp"))
    lines.coalesce(1).write.parquet(f"{scratch}/score_lines.parquet")
    spread = read_score_lines(spark, scratch)
    assert "RoundRobinPartitioning" not in spread._jdf.queryExecution().executedPlan().toString()
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism
    assert max(r["count"] for r in sizes) < 2 * min(r["count"] for r in sizes)
    assert sorted(r["value"] for r in spread.collect()) == sorted(value for value, _ in rows)


def test_current_copies_of_large_files_sort_no_lines(spark):
    """The list of files is over Spark's own limit for broadcasts, but has few rows beside the lines."""
    rows = [(f"line {i}", f"2015/0106/file{i % 50}.txt", f"2024-01-0{1 + i % 2}") for i in range(300)]
    rows += [(f"line {i}", f"2015/0106/file{i % 50}.txt", "2024-01-03") for i in range(300, 400)]
    lines = spark.createDataFrame(rows, "value string, source_file string, day string").select(
        "value", "source_file", F.col("day").cast("timestamp").alias("file_time"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        current = records.current_copies(lines)
        assert "Sort" not in current._jdf.queryExecution().executedPlan().toString()
        values = sorted(r["value"] for r in current.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert values == [f"line {i}" for i in range(300, 400)]
