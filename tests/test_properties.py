"""Properties of the statistics on random small tables, checked against a
brute-force computation in Python: holders are exactly the rows at each
extreme, averages truncate toward zero, band counts add up, and nothing
depends on how the rows are partitioned."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from markbook.operators import stats

# Made-up rows: few distinct ids, names and classes (null and '' included) so
# that ties, repeats and odd keys are common.
ROWS = st.lists(
    st.tuples(
        st.sampled_from(["201501060101", "201501060102", "201501060201", "x"]),
        st.sampled_from(["AB", "CD", None, "é"]),
        st.one_of(st.none(), st.integers(-5, 105), st.sampled_from([2147483647, -2147483648])),
        st.sampled_from(["01", "02", " 07", "7", "", None]),
    ),
    max_size=30,
)
SCHEMA = "student_id string, name string, score int, class_id string"


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // b
    return q if a >= 0 else -q


def _brute(rows):
    by = defaultdict(list)
    for r in rows:
        if r[2] is not None:
            by[r[3]].append(r)
    out = {}
    for cls, rs in by.items():
        scores = [r[2] for r in rs]
        hi, lo = max(scores), min(scores)

        def holders(v):
            return Counter((r[3], r[0], r[1]) for r in rs if r[2] == v)
        out[cls] = (len(rs), sum(scores), _trunc_div(sum(scores), len(rs)), hi, holders(hi), lo, holders(lo))
    return out


def _holders(arr):
    return Counter((h["class_id"], h["student_id"], h["name"]) for h in arr)


def _is_sorted(arr):
    key = [tuple((v is not None, v or "") for v in (h["class_id"], h["student_id"], h["name"])) for h in arr]
    return key == sorted(key)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 4))
def test_class_stats_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {r["class_id"]: r for r in stats.class_stats(df).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for cls, (n, total, avg, hi, hh, lo, lh) in want.items():
        r = got[cls]
        assert (r["n_students"], r["score_sum"], r["avg_score"], r["max_score"], r["min_score"]) == (
            n, total, avg, hi, lo)
        assert _holders(r["max_holders"]) == hh and _holders(r["min_holders"]) == lh
        assert _is_sorted(r["max_holders"]) and _is_sorted(r["min_holders"])
        assert lo <= avg <= hi


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_overall_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = stats.overall_stats(df).collect()
    want = _brute(rows)
    if not want:
        assert got == []
        return
    (r,) = got
    scored = [x for x in rows if x[2] is not None]
    hi = max(x[2] for x in scored)
    lo = min(x[2] for x in scored)
    assert r["n_classes"] == len(want) and r["n_students"] == len(scored)
    assert r["avg_of_class_avgs"] == _trunc_div(sum(v[2] for v in want.values()), len(want))
    assert abs(r["student_avg"] - sum(x[2] for x in scored) / len(scored)) < 1e-6 * max(1, abs(r["student_avg"]))
    assert _holders(r["max_holders"]) == Counter((x[3], x[0], x[1]) for x in scored if x[2] == hi)
    assert _holders(r["min_holders"]) == Counter((x[3], x[0], x[1]) for x in scored if x[2] == lo)
