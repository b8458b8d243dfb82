"""Landing score lines: reruns, batches in any order and re-deliveries."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from markbook.plans import ingest, job_queries, job_queries_sql
from tests.compare import assert_same, norm

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "value string, source_file string, file_time timestamp")


def _table_rows(spark, table):
    return Counter(tuple(norm(x) for x in r) for r in ingest.landed_rows(spark, table).collect())


# Made-up deliveries: file1 arrives, then a second copy changes one score,
# drops one line and adds a record filed under class 02; file2 arrives once.
FILE1_V1 = [("201501060101 AB 90", "2023/0001/file1.txt", T0), ("201501060102 CD 80", "2023/0001/file1.txt", T0),
            ("201501060103 EF 7x", "2023/0001/file1.txt", T0)]
FILE1_V2 = [("201501060101 AB 95", "2023/0001/file1.txt", T0 + dt.timedelta(days=1)),
            ("201501060201 GH 60", "2023/0001/file1.txt", T0 + dt.timedelta(days=1))]
FILE2 = [("201501060201 IJ 70", "2023/0001/file2.txt", T0), ("201501060201 IJ 70", "2023/0001/file2.txt", T0)]

EXPECTED = Counter([
    ("201501060101", "AB", 95, "01", "2023/0001/file1.txt"),
    ("201501060201", "GH", 60, "02", "2023/0001/file1.txt"),
    ("201501060201", "IJ", 70, "02", "2023/0001/file2.txt"),
    ("201501060201", "IJ", 70, "02", "2023/0001/file2.txt"),
])


@pytest.mark.parametrize("batches", [
    [FILE1_V1 + FILE1_V2 + FILE2],
    [FILE1_V1, FILE1_V2, FILE2],
    [FILE1_V2, FILE1_V1, FILE2],
    [FILE2, FILE1_V2, FILE1_V1, FILE1_V2, FILE2],
])
def test_batches_in_any_order(spark, scratch, batches):
    table = os.path.join(scratch, "landed")
    for b in batches:
        ingest.load_score_lines(spark, _lines(spark, b), table, n_buckets=4)
    assert _table_rows(spark, table) == EXPECTED


def test_replaced_copy_empties_its_partition(spark, scratch):
    table = os.path.join(scratch, "landed")
    ingest.load_score_lines(spark, _lines(spark, FILE1_V1), table, n_buckets=1)
    # The new copy has no record of class 01 left.
    later = [("201501060201 GH 60", "2023/0001/file1.txt", T0 + dt.timedelta(days=2))]
    ingest.load_score_lines(spark, _lines(spark, later), table, n_buckets=1)
    assert _table_rows(spark, table) == Counter([("201501060201", "GH", 60, "02", "2023/0001/file1.txt")])


def test_quarantine_holds_bad_lines_of_current_copies(spark, scratch):
    table = os.path.join(scratch, "landed")
    ingest.load_score_lines(spark, _lines(spark, FILE1_V1), table, n_buckets=4)
    q = ingest.quarantined_lines(spark, table).select("source_file", "line", "status").collect()
    assert [tuple(r) for r in q] == [("2023/0001/file1.txt", "201501060103 EF 7x", "bad_score")]
    ingest.load_score_lines(spark, _lines(spark, FILE1_V2), table, n_buckets=4)
    assert ingest.quarantined_lines(spark, table).count() == 0


def test_ingest_matches_sql(spark, sf_mid):
    df = job_queries.ingest_score_files(spark, sf_mid)
    assert_same(df, sf_mid, job_queries_sql.INGEST_SCORE_FILES)


def test_two_loads_equal_one(spark, sf_small, scratch):
    from markbook.sources.tables import read_score_lines
    from pyspark.sql import functions as F
    lines = read_score_lines(spark, sf_small)
    cut = lines.agg(F.percentile_approx(F.col("file_time").cast("long"), 0.5)).first()[0]
    one = os.path.join(scratch, "one")
    ingest.load_score_lines(spark, lines, one, n_buckets=8)
    two = os.path.join(scratch, "two")
    ingest.load_score_lines(spark, lines.where(F.col("file_time").cast("long") > cut), two, n_buckets=8)
    ingest.load_score_lines(spark, lines.where(F.col("file_time").cast("long") <= cut), two, n_buckets=8)
    ingest.load_score_lines(spark, lines, two, n_buckets=8)
    assert _table_rows(spark, one) == _table_rows(spark, two)


def test_ingest_matches_sql_on_odd_rows(spark, odd):
    df = job_queries.ingest_score_files(spark, odd)
    assert_same(df, odd, job_queries_sql.INGEST_SCORE_FILES)
