"""The report jobs run over the ``score_lines`` table of a data folder.

Each query runs its job into a new folder under the session's shared
checkpoint folder and returns the lines of the written reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.plans import jobs
from markbook.sources.fs import fresh_dir
from markbook.sources.tables import read_score_lines


def run_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Statistics job: class report ``out`` and overall report ``out2``."""
    out = fresh_dir(spark, "statistics") + "/out"
    jobs.run(spark, jobs.STATISTICS, read_score_lines(spark, base), out)
    return jobs.written_reports(spark, jobs.STATISTICS, out)


def run_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Grade distribution job: class report ``out3`` and overall report ``out4``."""
    out = fresh_dir(spark, "distribution") + "/out"
    jobs.run(spark, jobs.DISTRIBUTION, read_score_lines(spark, base), out)
    return jobs.written_reports(spark, jobs.DISTRIBUTION, out)


def ingest_score_files(spark: SparkSession, base: str) -> DataFrame:
    """Land the score lines into a new class-partitioned table; return its rows."""
    from markbook.plans import ingest

    table = fresh_dir(spark, "landed-scores")
    ingest.load_score_lines(spark, read_score_lines(spark, base), table)
    return ingest.landed_rows(spark, table)


def incremental_class_stats_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the days of exam records into a new stored class summary, half a year at a time.

    The first half is merged again at the end, as after a repeated delivery,
    which changes nothing. Records without a time are merged with the second half.
    """
    from markbook.plans import merge
    from markbook.sources.tables import read_exam_scores
    from markbook.streaming.daily import utc_day

    store = fresh_dir(spark, "class-summary")
    rows = read_exam_scores(spark, base)
    first_half = F.coalesce(F.month(utc_day(F.col("recorded_at"))) <= 6, F.lit(False))
    for days in (first_half, ~first_half, first_half):
        merge.merge_days(spark, rows.where(days), store)
    return merge.summary(spark, store)


def class_quantiles_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Store daily summaries of the exam scores; the quartiles of each class by month and year from them."""
    from markbook.plans import periods
    from markbook.sources.tables import read_exam_scores

    store = fresh_dir(spark, "daily-scores")
    periods.store_days(read_exam_scores(spark, base), store)
    return periods.class_quantiles(spark, store, periods.months_and_years(spark, store))
