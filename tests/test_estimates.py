"""Approximate, sampled and trimmed estimates checked against exact answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from markbook.operators import estimates
from markbook.plans import exam
from markbook.sources.tables import read_exam_scores
from tests.compare import duck_rows


def _scores_by_class(base):
    _, rows = duck_rows(base, "SELECT class_id, score FROM exam_scores WHERE score IS NOT NULL")
    by = defaultdict(list)
    for c, s in rows:
        by[c].append(s)
    return {c: sorted(v) for c, v in by.items()}


def _allowed(sorted_scores, q):
    n = len(sorted_scores)
    centre, slack = math.ceil(q * n), math.ceil(0.01 * n)
    lo, hi = max(1, centre - slack), min(n, centre + slack)
    return set(sorted_scores[lo - 1:hi])


@pytest.fixture(params=["sf_mid", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_class_median_within_rank_error(spark, base):
    by = _scores_by_class(base)
    got = {r.class_id: (r.n_students, r.median_score) for r in exam.approx_class_median(spark, base).collect()}
    assert set(got) == set(by)
    for c, s in by.items():
        assert got[c][0] == len(s)
        assert got[c][1] in _allowed(s, 0.5)


def test_deciles_within_rank_error(spark, base):
    all_scores = sorted(x for v in _scores_by_class(base).values() for x in v)
    rows = sorted(exam.approx_score_quantiles(spark, base).collect())
    assert [r.q for r in rows] == estimates.DECILES
    for r in rows:
        assert r.score in _allowed(all_scores, r.q)
    assert [r.score for r in rows] == sorted(r.score for r in rows)


def test_distinct_students_within_five_percent(spark, base):
    _, rows = duck_rows(base, "SELECT class_id, count(*), count(DISTINCT student_id) FROM exam_scores GROUP BY 1")
    exact = {c: (n, d) for c, n, d in rows}
    got = {r.class_id: (r.n_rows, r.approx_students) for r in exam.approx_distinct_students(spark, base).collect()}
    assert set(got) == set(exact)
    for c, (n, d) in exact.items():
        assert got[c][0] == n
        assert abs(got[c][1] - d) <= 0.05 * d and got[c][1] <= n


def test_distinct_students_of_many_small_classes(spark):
    rows = spark.range(2000 * 19).selectExpr("cast(id % 2000 as string) AS class_id", "concat('s', id) AS student_id")
    got = estimates.approx_distinct_students(rows).where("approx_students <> 19").count()
    assert got == 0


def test_frequent_names_bounds(spark, base):
    _, rows = duck_rows(base, "SELECT name, count(*) FROM exam_scores WHERE name IS NOT NULL GROUP BY 1")
    true = dict(rows)
    n = sum(true.values())
    got = {r.name: r.approx_count for r in exam.approx_frequent_names(spark, base).collect()}
    for name, c in true.items():
        if c >= 0.001 * n:
            assert name in got
        if c < 0.0005 * n:
            assert name not in got
    for name, c in got.items():
        assert true[name] - 0.0005 * n <= c <= true[name]


def _key(r):
    return (r[0] is not None, r[0] or "")


def test_sample_ignores_partitioning(spark, sf_mid):
    scores = read_exam_scores(spark, sf_mid)
    a = sorted((tuple(r) for r in estimates.sampled_class_average(scores).collect()), key=_key)
    b = sorted((tuple(r) for r in estimates.sampled_class_average(scores.repartition(7, "student_id")).collect()), key=_key)
    assert a == b
    total = sum(r[1] for r in a)
    scored = scores.where("score IS NOT NULL").count()
    assert 0.08 * scored < total < 0.12 * scored


def test_sample_mean_close_for_large_classes(spark):
    from tests.conftest import data_root
    import os
    base = os.path.join(data_root(), "sf0.1")
    by = _scores_by_class(base)
    got = {r.class_id: r.est_avg for r in exam.sampled_class_average(spark, base).collect()}
    for c, s in by.items():
        if len(s) >= 5000 and min(s) >= 0 and max(s) <= 100:
            assert abs(got[c] - np.mean(s)) <= 2.0


def _brute_trim(scores):
    kept = list(scores)
    rounds = 0
    while True:
        rounds += 1
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
        new = [x for x in kept if abs(x - m) <= 3 * s]
        if len(new) == len(kept):
            return len(kept), len(scores) - len(kept), rounds, sum(kept) / len(kept)
        kept = new


def test_trimmed_mean_matches_brute_force(spark, base):
    by = _scores_by_class(base)
    got = {r.class_id: r for r in exam.trimmed_class_mean(spark, base).collect()}
    assert set(got) == set(by)
    for c, s in by.items():
        n_kept, n_removed, rounds, mean = _brute_trim(s)
        r = got[c]
        assert (r.n_kept, r.n_removed, r.rounds) == (n_kept, n_removed, rounds), c
        assert r.trimmed_mean == pytest.approx(mean, rel=1e-12)


def test_trimmed_mean_small_cases(spark):
    # Made-up classes: all equal, one outlier, and a single record.
    rows = [("a", 50)] * 5 + [("b", 70)] * 30 + [("b", 2147483647)] + [("c", -3)]
    df = spark.createDataFrame(rows, "class_id string, score int")
    got = {r.class_id: tuple(r)[1:] for r in estimates.trimmed_class_mean(df).collect()}
    assert got["a"] == (5, 0, 1, 50.0)
    assert got["b"] == (30, 1, 2, 70.0)
    assert got["c"] == (1, 0, 1, -3.0)
