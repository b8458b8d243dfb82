"""Merging daily batches gives the full recomputation, in any order, and
merging a batch twice changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from markbook.plans import exam, job_queries, merge
from markbook.sources.tables import read_exam_scores
from markbook.streaming.daily import utc_day
from tests.compare import assert_same

CLASS_STATS_SQL = (os.path.dirname(exam.__file__) + "/class_stats.sql")


def test_single_merge_matches_sql(spark, sf_mid):
    df = job_queries.incremental_class_stats_merge(spark, sf_mid)
    assert_same(df, sf_mid, open(CLASS_STATS_SQL).read())


def test_batches_in_any_order_and_repeated(spark, odd, scratch):
    rows = read_exam_scores(spark, odd).withColumn("__day", utc_day(F.col("recorded_at")))
    days = sorted(r[0] for r in rows.select("__day").distinct().collect())
    thirds = [days[i::3] for i in range(3)]
    store = os.path.join(scratch, "store")
    for group in [thirds[2], thirds[0], thirds[2], thirds[1]]:
        merge.merge_days(spark, rows.where(F.col("__day").isin(group)).drop("__day"), store)
    assert_same(merge.summary(spark, store), odd, open(CLASS_STATS_SQL).read())


def test_records_without_a_time_are_merged(spark, sf_small, scratch):
    rows = read_exam_scores(spark, sf_small)
    untimed = F.when(F.pmod(F.xxhash64("student_id"), F.lit(3)) > 0, F.col("recorded_at"))
    rows.withColumn("recorded_at", untimed).write.parquet(f"{scratch}/exam_scores.parquet")
    got = job_queries.incremental_class_stats_merge(spark, scratch)
    assert sorted(got.collect(), key=str) == sorted(exam.class_stats(spark, scratch).collect(), key=str)
