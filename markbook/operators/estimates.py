"""Approximate, sampled and outlier-resistant summaries of score records.

All of them run as partially aggregated groupBy plans: sketches and
histograms are merged across tasks, so a very large class never has to fit in
one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.operators.stats import counted

# Rank accuracy of the quantile sketches: the returned value's rank is within
# n / QUANTILE_ACCURACY of the requested rank.
QUANTILE_ACCURACY = 10_000
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_class_median(scores: DataFrame, group: str = "class_id", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median score per class (a score that occurs)."""
    return counted(scores).groupBy(group).agg(
        F.count(F.lit(1)).alias("n_students"),
        F.percentile_approx("score", 0.5, accuracy).cast("int").alias("median_score"),
    )


def approx_score_quantiles(scores: DataFrame, qs: list[float] = DECILES,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate score quantiles over all records, one row per ``q``."""
    agg = counted(scores).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", qs, accuracy).alias("scores"),
    ).where(F.col("n") > 0)
    q_values = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(F.posexplode("scores").alias("i", "score"), q_values.alias("qs")).select(
        F.get(F.col("qs"), F.col("i")).alias("q"), F.col("score").cast("int").alias("score")
    )


def approx_distinct_students(scores: DataFrame, group: str = "class_id", log2_size: int = 14) -> DataFrame:
    """Exact row count and HyperLogLog estimate of distinct student ids per class.

    A sketch has 2 to the power of ``log2_size`` registers and holds small classes
    exactly. The estimate is capped by the row count, which it can never truly exceed.
    """
    return scores.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("student_id", log2_size)).alias("__approx"),
    ).select(group, "n_rows", F.least("__approx", "n_rows").cast("bigint").alias("approx_students"))


def frequent_names(scores: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Names occurring in at least ``support`` of the named records.

    Counts are partially aggregated per task, so memory stays bounded by the
    distinct names of a task and the hash table spills when needed; the total
    reuses the same shuffle. Every name with count >= ``support`` * N is
    reported, none under (``support`` - ``error``) * N, and counts are exact.
    """
    named = scores.where(F.col("name").isNotNull())
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count").alias("n")).select("n").scalar()
    return counts.where(F.col("approx_count") >= F.lit(support - error) * total)


def bernoulli_keep(key: F.Column, fraction: float, seed: int) -> F.Column:
    """True for about ``fraction`` of keys, decided by a seeded hash of the key
    alone, so the sample does not depend on partitioning or row order."""
    u = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return u < F.lit(fraction)


def sampled_class_average(scores: DataFrame, fraction: float = 0.1, seed: int = 42,
                          group: str = "class_id") -> DataFrame:
    """Mean score per class from a reproducible Bernoulli sample of the records.

    Each record is kept with probability ``fraction``, decided by hashing its
    values and its number among identical records with ``seed``. So the sample is
    the same however the records are stored, and repeats are drawn one by one.
    """
    alike = counted(scores).groupBy(group, "score", F.xxhash64(*scores.columns).alias("__row")).count()
    each = alike.withColumn("__nth", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
    sample = each.where(bernoulli_keep(F.struct("__row", "__nth"), fraction, seed))
    return sample.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_sampled"),
        F.avg(F.col("score").cast("double")).alias("est_avg"),
    )


TRIM_SCHEMA = "class_id string, n_kept bigint, n_removed bigint, rounds int, trimmed_mean double"


def _trim_group(pdf: pd.DataFrame, k: float) -> pd.DataFrame:
    """Iterative k-sigma clipping on one class's score histogram."""
    x = pdf["score"].to_numpy(dtype=np.float64)
    n = pdf["n"].to_numpy(dtype=np.int64)
    xi = pdf["score"].to_numpy(dtype=np.int64)
    keep = np.ones(len(x), dtype=bool)
    rounds = 0
    while True:
        rounds += 1
        cnt = int(n[keep].sum())
        mean = float(sum(int(a) * int(b) for a, b in zip(xi[keep], n[keep]))) / cnt
        var = float(np.sum(n[keep] * (x[keep] - mean) ** 2)) / cnt
        drop = keep & (np.abs(x - mean) > k * np.sqrt(var))
        if not drop.any():
            break
        keep &= ~drop
    n_kept = int(n[keep].sum())
    total = sum(int(a) * int(b) for a, b in zip(xi[keep], n[keep]))
    return pd.DataFrame({
        "class_id": [pdf["class_id"].iloc[0]],
        "n_kept": [n_kept],
        "n_removed": [int(n.sum()) - n_kept],
        "rounds": [rounds],
        "trimmed_mean": [total / n_kept],
    })


def trimmed_class_mean(scores: DataFrame, k: float = 3.0, group: str = "class_id") -> DataFrame:
    """Class mean after repeatedly removing scores more than ``k`` population
    standard deviations from the mean of the kept scores, until a round removes
    nothing.

    The records are first reduced to a histogram (class, score, count) by a
    partially aggregated groupBy; the rounds then run on each class's
    histogram, whose size is its number of distinct scores, not of records.
    """
    hist = counted(scores).groupBy(group, "score").agg(F.count(F.lit(1)).alias("n"))
    hist = hist.withColumnRenamed(group, "class_id") if group != "class_id" else hist
    out = hist.groupBy("class_id").applyInPandas(lambda pdf: _trim_group(pdf, k), schema=TRIM_SCHEMA)
    return out.withColumnRenamed("class_id", group) if group != "class_id" else out
