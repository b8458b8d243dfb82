"""Confidence intervals of class averages by resampling."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With so many resamples, the 2.5 % point found has a standard error of a quarter of a percent.
RESAMPLES = 4000
# Numbers that one step of the resampling holds in memory.
_STEP = 1 << 22


def resampled_averages(scores: np.ndarray, counts: np.ndarray, resamples: int, random: np.random.Generator) -> np.ndarray:
    """Averages of resamples, each drawn with replacement and as large as the sample.

    ``scores`` are the distinct scores and ``counts`` the records of each. How often
    a resample has each score is drawn at once (a multinomial variable), so the work doesn't depend on
    the number of records.
    """
    n = int(counts.sum())
    step = max(1, _STEP // len(scores))
    sizes = [min(step, resamples - done) for done in range(0, resamples, step)]
    middle = scores[0]  # differences from it lose no digits to large scores
    return np.concatenate([random.multinomial(n, counts / n, size) @ (scores - middle) for size in sizes]) / n + middle


def class_average_intervals(records: DataFrame, level: float = 0.95, seed: int = 42, resamples: int = RESAMPLES) -> DataFrame:
    """Each class's average score with a bootstrap confidence interval of ``level``.

    Records without a score are left out, repeats count, and a null class is a class of its own. Returns
    ``class_id, n_students, avg_score, lower, upper``. The result depends on the scores and the seed only, not on
    the order or partitioning of the records.

    Spark counts the records by class and score; resampling needs no more than these counts.
    """
    tail = (1 - level) / 2

    def interval(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("score", ignore_index=True)
        name = group["class_id"].iloc[0]
        own = hashlib.sha256(repr((seed, None if pd.isna(name) else name)).encode()).digest()
        scores, counts = group["score"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
        averages = resampled_averages(scores, counts, resamples, np.random.default_rng(list(own)))
        lower, upper = np.clip(np.quantile(averages, [tail, 1 - tail]), scores[0], scores[-1])
        total = sum(a * b for a, b in zip(scores.tolist(), counts.tolist()))
        return pd.DataFrame({"class_id": [name], "n_students": [counts.sum()], "avg_score": [total / int(counts.sum())],
                             "lower": [lower], "upper": [upper]})

    counts = records.where("score IS NOT NULL").groupBy("class_id", "score").agg(F.count("*").alias("n"))
    return counts.groupBy("class_id").applyInPandas(
        interval, "class_id string, n_students long, avg_score double, lower double, upper double"
    )
