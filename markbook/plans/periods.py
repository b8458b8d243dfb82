"""Score quantiles of classes for any range of days, from stored daily summaries.

The store is a Parquet table partitioned by ``day``. It has a row per class with its
number of scores and a sketch of them, of bounded size. Sketches of several days can be
merged, so a range of days is answered without the records. Storing a day
again replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.sources.partitioned import read_partitioned, write_partitions
from markbook.streaming.daily import utc_day

# Size parameter of the sketches. Ranks are within 0.3 % of the records with 99 % confidence,
# which leaves room for a bound of 1 %.
SKETCH_SIZE = 2000

STORE = T.StructType([
    T.StructField("class_id", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("scores", T.BinaryType()), T.StructField("day", T.DateType()),
])


def store_days(records: DataFrame, store: str, size: int = SKETCH_SIZE) -> None:
    """Summarise whole UTC days of ``recorded_at``; records without a score or time are left out."""
    counted = records.where("score IS NOT NULL AND recorded_at IS NOT NULL")
    daily = counted.groupBy("class_id", utc_day(F.col("recorded_at")).alias("day")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint(F.col("score").cast("long"), size).alias("scores")
    )
    write_partitions(daily.select(*STORE.fieldNames()), store, ["day"])


def class_quantiles(spark: SparkSession, store: str, periods: DataFrame, qs: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Score quantiles of each class in each of ``periods`` (``first_day, last_day``, both included).

    Returns ``class_id, first_day, last_day, q, n_students, score`` for periods with scores.
    ``n_students`` is exact; ``score`` is one that occurs and has about the asked rank. Periods may
    overlap, and only the days that they cover are read.
    """
    # by single days, so that the join has an equal key
    days = periods.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = read_partitioned(spark, store, STORE).join(F.broadcast(days), "day").groupBy(
        "class_id", "first_day", "last_day"
    ).agg(F.sum("n").alias("n_students"), F.kll_merge_agg_bigint("scores").alias("scores"))
    points = F.array(*[
        F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_bigint("scores", F.lit(q)).cast("int").alias("score"))
        for q in qs
    ])
    return merged.select("class_id", "first_day", "last_day", "n_students", F.inline(points)).select(
        "class_id", "first_day", "last_day", "q", "n_students", "score"
    )


def months_and_years(spark: SparkSession, store: str) -> DataFrame:
    """Every calendar month and year that has a stored day."""
    day = F.col("day")
    month = F.struct(F.trunc(day, "month").alias("first_day"), F.last_day(day).alias("last_day"))
    year = F.struct(F.trunc(day, "year").alias("first_day"), F.make_date(F.year(day), F.lit(12), F.lit(31)).alias("last_day"))
    return read_partitioned(spark, store, STORE).select(F.inline(F.array(month, year))).distinct()
