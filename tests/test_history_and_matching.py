"""Queries over delivery history, matched students, sketches and resampling,
against brute-force versions and their stated error bounds."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from markbook.operators import history, intervals, matching
from markbook.plans import exam, feed, job_queries, lines, lines_sql, periods
from markbook.sources.tables import read_exam_scores
from markbook.streaming import latest
from markbook.streaming.sources import score_feed_stream
from tests.compare import duck_rows

LINES = "value string, source_file string, file_time timestamp"


def _lines(spark, rows):
    return spark.createDataFrame([(v, f, t and dt.datetime(2024, 1, *t)) for v, f, t in rows], LINES)


def test_stats_as_of_midnights_with_copies_of_one_day(spark):
    rows = [
        ("201501060101 A 50", "f", (1, 10)), ("201501060102 B 90", "f", (2, 0)), ("201501060103 C 70", "f", (2, 5)),
        ("201501060103 C 70", "f", (2, 5)), ("201501060104 D 70", "g", (2, 6)), ("no record", "h", (4, 0)), ("201501060109 E 1", "u", None),
    ]
    got = {(r["as_of"].day, r["class_id"]): tuple(r)[2:] for r in history.class_stats_as_of(_lines(spark, rows)).collect()}
    assert got == {(2, "01"): (1, 90, 90, 90, 1, 90, 1), (3, "01"): (3, 210, 70, 70, 3, 70, 3), (4, "01"): (3, 210, 70, 70, 3, 70, 3)}


def test_sessions_end_after_half_an_hour(spark):
    rows = [("", "b", (1, 0, 0)), ("x", "a", (1, 0, 30)), ("x", "a", (1, 0, 30)), ("x", "a", (1, 1, 0, 1)), ("x", "a", None)]
    got = history.delivery_sessions(_lines(spark, rows)).orderBy("first_delivery").collect()
    assert [(r["n_copies"], r["files"], r["n_lines"]) for r in got] == [(2, ["a", "b"], 3), (1, ["a"], 1)]


def test_ranking_agreement_by_hand(spark):
    ids = "2015010601"
    before, after = [1, 2, 2, 3, 5], [2, 1, 3, 3, None]
    rows = [(f"{ids}{i:02} A {s}", "f", (day, 0)) for day, copy in ((1, before), (2, after)) for i, s in enumerate(copy) if s]
    rows += [(f"{ids}09 A 1", "f", (1, 0)), (f"{ids}09 A 1", "f", (2, 0)), (f"{ids}09 A 2", "f", (2, 0)), ("", "f", (3, 0))]
    got = sorted(matching.ranking_agreement(_lines(spark, rows)).collect())
    # of six pairs one ties before and one after
    assert [tuple(r)[2:5] for r in got] == [(4, 3, 1), (0, 0, 0)]
    assert math.isclose(got[0]["tau"], 2 / 5) and got[1]["tau"] is None


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _misspelt(students: set) -> set:
    found = set()
    for (a, m), (b, n) in itertools.combinations(sorted(students), 2):
        differ = [(x, y) for x, y in zip(a, b) if x != y]
        if len(a) != len(b) or len(differ) != 1 or not all(x in "0123456789" for x in differ[0]):
            continue
        edits = _edits(m, n)
        if 1 <= edits <= 2 and 3 * edits <= max(len(m), len(n)):
            found.add((a, m, b, n, edits))
    return found


def test_misspelt_students_equal_all_pairs(spark):
    chance = random.Random(3)
    made = {("2015010" + "".join(chance.choices("012A٣", k=3)), "".join(chance.choices("ABé", k=chance.randint(0, 7)))) for _ in range(400)}
    rows = spark.createDataFrame([*made, *list(made)[:9], (None, "AB"), ("2015010000", None), ("", "ABC"), ("1", "ABCD")],
                                 "student_id string, name string")
    got = [tuple(r) for r in matching.misspelt_students(rows).collect()]
    assert len(got) == len(set(got)) and set(got) == _misspelt(made | {("1", "ABCD")}) != set()


def test_misspelt_students_shuffles_no_record_once_a_digit(spark):
    ids = ["1", "2", "12", "13", "23", "2015010601", "2015010701", "2915010601", "2015010602", "A015010601"]
    rows = spark.createDataFrame([(i, name) for i in ids for name in ("ANNA", "ANNE")], "student_id string, name string")
    found = matching.misspelt_students(rows)
    assert {tuple(r) for r in found.collect()} == _misspelt({tuple(r) for r in rows.collect()}) != set()
    exchanges = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Repartition" in x or "Join" in x]
    assert len(exchanges) == 1 and "rest" in exchanges[0]


def test_misspelt_students_of_the_files(spark, sf_small):
    _, rows = duck_rows(sf_small, lines_sql.PARSE_SCORES)
    assert {tuple(r) for r in lines.misspelt_students(spark, sf_small).collect()} == _misspelt({r[:2] for r in rows})


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_shared_students_within_their_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    students = defaultdict(set)
    for student, _, _, file in duck_rows(base, lines_sql.PARSE_SCORES)[1]:
        students[file.split("/")[-2]].add(student)
    got = {(r["unit_a"], r["unit_b"]): r["n_shared"] for r in lines.shared_students(spark, base).collect()}
    assert set(got) == set(itertools.combinations(sorted(students), 2))
    for (a, b), n in got.items():
        common, either = len(students[a] & students[b]), len(students[a] | students[b])
        assert abs(n - common) <= math.ceil(0.1 * math.sqrt(common * either))


def test_shared_students_of_large_units(spark):
    ids = spark.range(60_000).selectExpr("cast(id as string) AS student_id", "explode(array('a', 'b')) AS unit").where(
        "unit = 'a' AND student_id < '7' OR unit = 'b' AND student_id >= '6'")
    got = matching.shared_students(ids.selectExpr("student_id", "concat('2024/', unit, '/file1.txt') AS source_file")).collect()
    common = ids.groupBy("student_id").count().where("count = 2").count()
    assert len(got) == 1 and 0 < abs(got[0]["n_shared"] - common) <= 0.1 * math.sqrt(common * 60_000)


def _cheapest_cut(days: list[list[int]]) -> list[int]:
    """The first days of the best of all cuts; costs that differ by rounding only are equal."""
    scores = [s for day in days for s in day]
    penalty = 3 * float(np.var(scores)) * math.log(len(scores))
    cuts = [(0, *c) for k in range(len(days)) for c in itertools.combinations(range(1, len(days)), k)]
    parts = lambda cut: [sum(days[a:b], []) for a, b in zip(cut, [*cut[1:], len(days)])]
    return list(min(cuts, key=lambda cut: (round(sum(penalty + np.var(p) * len(p) for p in parts(cut)), 6), len(cut), cut)))


def test_steady_periods_are_the_best_of_all_cuts():
    random_ = np.random.default_rng(8)
    cases = [[[0], [1], [0]], [[5]] * 6, [[0]] * 4 + [[9]] * 4, [[0, 9]] * 5, [[1]], [[0], [9], [0], [9], [0]]]
    cases += [[random_.integers(0, 5, random_.integers(1, 30)).tolist() for _ in range(7)] for _ in range(10)]
    cases += [[(random_.integers(0, 5, 20) + 40 * (day // 3)).tolist() for day in range(9)]]
    for days in cases:
        got = history.steady_periods([len(d) for d in days], [sum(d) for d in days], [sum(s * s for s in d) for d in days])
        assert got == _cheapest_cut(days), days


def test_average_shifts_cover_every_record(spark, sf_mid):
    got = defaultdict(list)
    for r in lines.class_average_shifts(spark, sf_mid).collect():
        got[r["class_id"]].append(r)
    for r in lines.class_stats_from_files(spark, sf_mid).collect():
        found = sorted(got.pop(r["class_id"]), key=lambda p: p["first_day"])
        assert sum(p["n_students"] for p in found) == r["n_students"]
        assert math.isclose(sum(p["n_students"] * p["avg_score"] for p in found), r["score_sum"], abs_tol=1e-3)
        assert all(a["last_day"] < b["first_day"] for a, b in zip(found, found[1:]))
    assert not got


def test_intervals_have_their_level_and_are_reproducible(spark, sf_mid):
    first = sorted(feed.class_average_intervals(spark, sf_mid).collect(), key=str)
    records = spark.read.parquet(f"{sf_mid}/score_feed.parquet")
    assert sorted(intervals.class_average_intervals(records.repartition(7)).collect(), key=str) == first
    by_class = defaultdict(list)
    for r in records.where("score IS NOT NULL").select("class_id", "score").collect():
        by_class[r["class_id"]].append(r["score"])
    assert set(by_class) == {r["class_id"] for r in first}
    chance = np.random.default_rng(1)
    for r in first:
        scores = np.array(by_class[r["class_id"]])
        assert r["n_students"] == len(scores) and math.isclose(r["avg_score"], scores.mean())
        assert scores.min() <= r["lower"] <= r["upper"] <= scores.max()
        if len(scores) >= 100:
            means = [chance.choice(scores, len(scores)).mean() for _ in range(3000)]
            low, low_end, high, high_end = np.quantile(means, [0.01, 0.05, 0.95, 0.99])
            assert low < r["lower"] < low_end and high < r["upper"] < high_end


@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_quantiles_by_period_within_one_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    scores = defaultdict(list)
    for r in read_exam_scores(spark, base).where("score IS NOT NULL").collect():
        day = r["recorded_at"].date()
        next_month = (day.replace(day=1) + dt.timedelta(31)).replace(day=1)
        scores[r["class_id"], day.replace(day=1), next_month - dt.timedelta(1)].append(r["score"])
        scores[r["class_id"], day.replace(month=1, day=1), day.replace(month=12, day=31)].append(r["score"])
    got = defaultdict(dict)
    for r in job_queries.class_quantiles_by_period(spark, base).collect():
        got[r["class_id"], r["first_day"], r["last_day"]][r["q"]] = (r["n_students"], r["score"])
    assert set(got) == set(scores)
    for period, found in got.items():
        own, n = sorted(scores[period]), len(scores[period])
        assert list(sorted(found)) == [0.25, 0.5, 0.75] and sorted(found.values()) == [found[q] for q in sorted(found)]
        for q, (counted, score) in found.items():
            at, off = math.ceil(q * n), math.ceil(0.01 * n)
            assert counted == n and score in own[max(0, at - off - 1) : at + off]


def test_a_day_stored_again_replaces_itself(spark, sf_small, scratch):
    records = read_exam_scores(spark, sf_small)
    for part in (records, records.where("recorded_at < '2024-03-01'")):
        periods.store_days(part, f"{scratch}/days")
    span = spark.sql("SELECT date'2024-01-01' AS first_day, date'2024-12-31' AS last_day")
    got = {r["class_id"]: r["n_students"] for r in periods.class_quantiles(spark, f"{scratch}/days", span).collect()}
    assert got == {r["class_id"]: r["n_students"] for r in exam.class_average(spark, sf_small).collect()}


def test_latest_scores_over_many_batches_and_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(latest, "MERGE_EVERY", 3)
    time = lambda day: dt.datetime(2024, 1, day)
    feeds = [
        [("a", "01", 50, time(5), time(7)), ("b", None, 60, time(5), time(7)), ("c", "01", None, time(6), time(7))],
        [("a", "01", 40, time(4), time(14)), ("b", "02", 60, time(5), time(7)), ("b", "02", None, time(9), time(14))],
        [("a", "02", 70, time(5), time(14)), ("a", "02", 70, time(5), time(14)), ("a", "03", 60, time(5), time(14))],
        [("a", "01", 10, time(1), time(28)), ("d", "", 1, time(1), time(28))],
    ]
    schema = "student_id string, class_id string, score int, recorded_at timestamp, arrived_at timestamp"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/feed")
    root, checkpoint = f"{scratch}/latest", f"{scratch}/checkpoint"
    assert latest.current_scores(spark, root).collect() == []
    for rows in feeds:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        latest.run(score_feed_stream(spark, f"{scratch}/feed", max_files=1), root, checkpoint)
    got = sorted(tuple(r)[:4] for r in latest.current_scores(spark, root).collect())
    assert got == [("a", "02", 70, time(5)), ("b", "02", 60, time(5)), ("d", "", 1, time(1))]


def test_tables_without_rows(spark):
    none = _lines(spark, [])
    assert history.class_stats_as_of(none).collect() == [] and history.delivery_sessions(none).collect() == []
    assert matching.ranking_agreement(none).collect() == []
    records = spark.createDataFrame([], "student_id string, name string, score int, class_id string, source_file string, file_time timestamp")
    for found in (matching.misspelt_students(records), matching.shared_students(records),
                  history.class_average_shifts(records), intervals.class_average_intervals(records)):
        assert found.collect() == []


def test_shared_students_compares_pairs_in_a_few_tasks_a_core(spark):
    ids = spark.range(60).selectExpr("string(id div 2) AS student_id", "concat('2024/', id % 30, '/file1.txt') AS source_file")
    cores, limit = spark.sparkContext.defaultParallelism, "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for the sketches of very many units
    try:
        assert cores <= matching.shared_students(ids).rdd.getNumPartitions() <= 4 * cores
    finally:
        spark.conf.set(limit, before)
