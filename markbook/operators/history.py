"""Score files over time: what held at past moments, when files came, and when averages moved."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.numbers import trunc_div
from markbook.operators.joins import join_summary
from markbook.operators.records import derive_class_id, parse_scores

_DAY_MICROS = 86_400_000_000


def _next_midnight(ts: str) -> F.Column:
    """Number of the first UTC midnight at or after a time, counted in days since 1970."""
    micros = F.unix_micros(ts)
    return trunc_div(micros + F.pmod(-micros, F.lit(_DAY_MICROS)), F.lit(_DAY_MICROS))


def _spans_of_copies(lines: DataFrame) -> DataFrame:
    """For each copy of a file the first midnight that sees it and the first that sees its successor."""
    copies = lines.where("file_time IS NOT NULL").select("source_file", "file_time").distinct()
    order = Window.partitionBy("source_file").orderBy("file_time")
    return copies.withColumn("since", _next_midnight("file_time")).withColumn("until", F.lead("since").over(order))


def class_stats_as_of(lines: DataFrame) -> DataFrame:
    """Class statistics as they stood at every midnight (UTC) since the first delivery.

    At a moment, the copy of each file that was delivered last counts. Returns one
    row per moment and class with a record: ``as_of, class_id, n_students,
    score_sum, avg_score`` (truncated toward zero) and both extremes with the number
    of records there. Repeated records count each time; lines without a delivery time
    belong to no moment.

    Records are never copied from day to day. They are first counted by class, score
    and the span in which their copy counted. The ends of the spans are additions and removals, and
    their running sum per class and score is what stood on each day. So all later steps
    handle rows by class, score and day, however many records there are.
    """
    spans = _spans_of_copies(lines)
    last = spans.agg(F.max("since")).scalar()
    seen = spans.where("until IS NULL OR since < until")
    records = join_summary(derive_class_id(parse_scores(lines)), seen, ["source_file", "file_time"])
    counts = records.groupBy("class_id", "score", "since", "until").agg(F.count("*").alias("n"))
    ends = F.inline(F.array(F.struct(F.col("since").alias("day"), F.col("n").alias("change")), F.struct(F.col("until").alias("day"), (-F.col("n")).alias("change"))))
    changes = counts.select("class_id", "score", ends).where("day IS NOT NULL")
    changes = changes.groupBy("class_id", "score", "day").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("class_id", "score").orderBy("day")
    standing = changes.select(
        "class_id", F.col("score").cast("long").alias("score"), "day",
        F.sum("change").over(order).alias("n"), F.lead("day").over(order).alias("next"),
    ).where("n > 0")
    daily = standing.withColumn("day", F.explode(F.sequence("day", F.coalesce(F.col("next") - 1, last))))
    stats = daily.groupBy("day", "class_id").agg(
        F.sum("n").alias("n_students"), F.sum(F.col("n") * F.col("score")).alias("score_sum"),
        F.max("score").cast("int").alias("max_score"), F.max_by("n", "score").alias("n_max"),
        F.min("score").cast("int").alias("min_score"), F.min_by("n", "score").alias("n_min"),
    )
    return stats.select(
        F.timestamp_seconds(F.col("day") * 86_400).alias("as_of"), "class_id", "n_students", "score_sum",
        trunc_div("score_sum", "n_students").alias("avg_score"), "max_score", "n_max", "min_score", "n_min",
    )


def delivery_sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of deliveries: each came at most ``gap_minutes`` after the one before.

    A delivery is one copy of a file. Returns per burst its first and last delivery
    time, ``n_copies``, the distinct ``files`` in order and ``n_lines``. Lines without a
    delivery time are left out.

    Deliveries of one slot of ``gap_minutes`` are always of one burst. So only the
    slots, whose number depends on the calendar alone, are put in order in one task.
    """
    gap = gap_minutes * 60_000_000
    copies = lines.where("file_time IS NOT NULL").groupBy("source_file", "file_time").agg(F.count("*").alias("n"))
    copies = copies.withColumn("time", F.unix_micros("file_time")).withColumn("slot", F.floor(F.col("time") / gap))
    slots = copies.groupBy("slot").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    order = Window.orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    bursts = slots.withColumn("starts", starts.cast("int")).select("slot", F.sum("starts").over(order).alias("burst"))
    return join_summary(copies, bursts, ["slot"]).groupBy("burst").agg(
        F.min("file_time").alias("first_delivery"), F.max("file_time").alias("last_delivery"),
        F.count("*").alias("n_copies"), F.array_sort(F.collect_set("source_file")).alias("files"),
        F.sum("n").alias("n_lines"),
    ).drop("burst")


def steady_periods(n: list[int], total: list[int], squares: list[int], weight: float = 3.0) -> list[int]:
    """Cut a series of days into periods of steady average; returns where each begins.

    ``n``, ``total`` and ``squares`` are each day's number of scores, their sum and
    the sum of their squares. The periods have the least sum of squared differences
    from their means plus ``weight * v * ln(count)`` for each period, ``v`` being the
    variance of all scores. Of equal cuts the one with the fewest periods counts, then
    the one that begins them earliest. All cuts are considered, by dynamic programming
    from the last day back.
    """
    # whole numbers of any size, so that a single huge score does not blur all others
    counts, sums, powers = (np.cumsum(np.array([0, *column], dtype=object)) for column in (n, total, squares))
    days = len(n)

    def spread(first: int, ends: slice) -> np.ndarray:
        m, s, q = (column[ends] - column[first] for column in (counts, sums, powers))
        return ((q * m - s * s) / m).astype(float)

    penalty = weight * spread(0, slice(days, days + 1))[0] / counts[days] * math.log(counts[days])
    cost, periods, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for first in range(days - 1, -1, -1):
        ends = slice(first + 1, days + 1)
        costs = spread(first, ends) + penalty + cost[ends]
        best = np.flatnonzero(costs <= costs.min() * (1 + 1e-12))
        fewest = best[np.argmin(periods[ends][best])]
        cost[first], periods[first], following[first] = costs[fewest], periods[ends][fewest] + 1, first + 1 + fewest
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def _periods_of_class(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    n, total = days["n"].tolist(), days["total"].tolist()
    starts = steady_periods(n, total, [int(x) for x in days["squares"]])
    ends = [*starts[1:], len(days)]
    return pd.DataFrame({
        "class_id": [days["class_id"].iloc[0]] * len(starts),
        "first_day": days["day"].iloc[starts].tolist(), "last_day": [days["day"].iloc[end - 1] for end in ends],
        "n_students": [sum(n[a:b]) for a, b in zip(starts, ends)],
        "avg_score": [sum(total[a:b]) / sum(n[a:b]) for a, b in zip(starts, ends)],
    })


def class_average_shifts(records: DataFrame) -> DataFrame:
    """Each class's days split into periods of steady average score (see :func:`steady_periods`).

    ``records`` has ``class_id``, ``score`` and ``file_time``, whose UTC day counts; rows without a score or a
    time are left out. Returns ``class_id, first_day, last_day, n_students, avg_score`` for each
    period; a class whose level never changed has one. Spark reduces the records to a row per
    class and day, and only these meet in one task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("file_time") / 86_400).cast("int"))
    score = F.col("score").cast("decimal(10,0)")
    daily = records.where("score IS NOT NULL AND file_time IS NOT NULL").groupBy("class_id", day.alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.col("score").cast("long")).alias("total"), F.sum(score * score).alias("squares")
    )
    return daily.groupBy("class_id").applyInPandas(
        _periods_of_class, "class_id string, first_day date, last_day date, n_students long, avg_score double"
    )
