"""Data-quality and delivery audits over score files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from markbook.operators.joins import join_summary
from markbook.operators.records import validate_scores

# The class number in a score file's name: ``.../file<N>.txt``.
FILE_CLASS_PATTERN = r"(?:^|/)file([0-9]+)\.txt\z"


def file_class(source_file) -> F.Column:
    """Class number N of a file named ``file<N>.txt`` (null for other names)."""
    return F.regexp_extract(source_file, FILE_CLASS_PATTERN, 1).try_cast("int")


def misfiled_records(records: DataFrame) -> DataFrame:
    """Records whose class (from the id) differs from the number in their file's name.

    A class that is not two ASCII digits never matches a file.
    """
    fc = file_class(F.col("source_file"))
    cls = F.col("class_id")
    wrong = ~cls.rlike(r"^[0-9]{2}\z") | (cls.try_cast("int") != F.col("file_class"))
    return (
        records.withColumn("file_class", fc)
        .where(wrong)
        .select("source_file", "student_id", "name", "score", "class_id", "file_class")
    )


def line_status_summary(lines: DataFrame) -> DataFrame:
    """Number of lines per file and status (statuses that occur only)."""
    return (
        validate_scores(lines)
        .groupBy("source_file", "status")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """Student ids in two or more records, with their distinct scores and files.

    Most ids occur once. Records are shuffled by id first and single ones dropped there, so
    no task gathers the ids of all records that it reads.
    """
    by_id = records.select("student_id", "score", "source_file").repartition("student_id")
    n_records = F.count(F.lit(1)).over(Window.partitionBy("student_id"))
    return (
        by_id.withColumn("n_records", n_records)
        .where(F.col("n_records") >= 2)
        .groupBy("student_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("score").alias("n_scores"),
            F.count_distinct("source_file").alias("n_files"),
        )
    )


def _consecutive_copies(lines: DataFrame) -> DataFrame:
    """One row per re-delivered copy: ``source_file, file_time, prev_time``.

    The copy list has one row per delivered copy, so ordering it per file is
    cheap however many lines a file has.
    """
    copies = lines.select("source_file", "file_time").distinct()
    order = Window.partitionBy("source_file").orderBy("file_time")
    return copies.withColumn("prev_time", F.lag("file_time").over(order)).where(F.col("prev_time").isNotNull())


def _redelivered(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """The lines of files that have come more than once."""
    return join_summary(lines, pairs.select("source_file").distinct(), ["source_file"], how="left_semi")


def _against_previous(per_copy: DataFrame, pairs: DataFrame, key: str, value: str, empty) -> DataFrame:
    """Put each copy's ``value`` per ``key`` beside the previous copy's.

    Returns ``source_file, file_time, <key>, before, after`` for every key in
    either copy, with ``empty`` where a copy lacks the key. The pair list is
    joined as a size-checked summary; the full outer join is keyed by file,
    copy and key, so it spreads over many tasks.
    """
    after = join_summary(per_copy, pairs.select("source_file", "file_time"), ["source_file", "file_time"],
                         how="left_semi").select("source_file", "file_time", key, F.col(value).alias("after"))
    as_previous = pairs.select("source_file", F.col("prev_time").alias("file_time"),
                               F.col("file_time").alias("later_time"))
    before = join_summary(per_copy, as_previous, ["source_file", "file_time"]).select(
        "source_file", F.col("later_time").alias("file_time"), key, F.col(value).alias("before"))
    return after.join(before, ["source_file", "file_time", key], "full_outer").select(
        "source_file", "file_time", key,
        F.coalesce("before", empty).alias("before"), F.coalesce("after", empty).alias("after"),
    )


def file_redelivery_changes(lines: DataFrame) -> DataFrame:
    """Lines a re-delivered copy added or removed, compared with the copy before it.

    Copies are compared as multisets of exact line text. Work is keyed by
    (file, copy, line text), so even a very large file spreads over many tasks.
    """
    pairs = _consecutive_copies(lines)
    counts = _redelivered(lines, pairs).groupBy("source_file", "file_time", "value").agg(F.count(F.lit(1)).alias("n"))
    both = _against_previous(counts, pairs, "value", "n", F.lit(0).cast("bigint"))
    return both.select(
        "source_file", "file_time", "value",
        F.col("before").cast("bigint").alias("n_before"), F.col("after").cast("bigint").alias("n_after"),
    ).where(F.col("n_before") != F.col("n_after"))

__all__ = [
    "class_stats_by_unit",
    "score_changes_between_copies",
    "duplicate_records",
    "file_class",
    "file_redelivery_changes",
    "line_status_summary",
    "misfiled_records",
]


def score_changes_between_copies(lines: DataFrame) -> DataFrame:
    """Students whose parsed scores differ between a re-delivered copy of a file
    and the copy just before it.

    One row per (file, later copy, student id) whose multiset of scores
    changed: ``scores_before`` and ``scores_after`` are the sorted scores of
    that id in each copy (empty when absent). Work is keyed by file, copy and
    student, so a large file spreads over many tasks.
    """
    from markbook.operators.records import parse_scores

    pairs = _consecutive_copies(lines)
    per_copy = (
        parse_scores(_redelivered(lines, pairs))
        .groupBy("source_file", "file_time", "student_id")
        .agg(F.sort_array(F.collect_list("score")).alias("scores"))
    )
    both = _against_previous(per_copy, pairs, "student_id", "scores",
                             F.array().cast("array<int>"))
    return both.select(
        "source_file", "file_time", "student_id",
        F.col("before").alias("scores_before"), F.col("after").alias("scores_after"),
    ).where(F.col("scores_before") != F.col("scores_after"))


# A score file's path: <year>/<unit>/file<N>.txt.
UNIT_PATTERN = r"(?:^|/)([^/]+)/([^/]+)/[^/]+\z"


def class_stats_by_unit(records: DataFrame) -> DataFrame:
    """Count, sum, truncated average and extremes per year, unit and class,
    the year and unit taken from the file's folders."""
    from markbook.operators.stats import class_summary

    with_unit = records.select(
        "*",
        F.regexp_extract("source_file", UNIT_PATTERN, 1).alias("year"),
        F.regexp_extract("source_file", UNIT_PATTERN, 2).alias("unit"),
    )
    return class_summary(with_unit, ["year", "unit", "class_id"]).select(
        "year", "unit", "class_id", "n_students", "score_sum", "avg_score", "max_score", "min_score"
    )


def reconcile_scores(**sources: DataFrame) -> DataFrame:
    """Students on whom several sources of scores do not agree.

    Each source has ``student_id`` and ``score``. Returns ``student_id`` and, named as the
    source, its distinct scores in ascending order: null if it has no record of the student, and
    empty if it has records without a score only. Students with the same scores in all sources have no row.
    """
    tagged = [rows.select("student_id", "score", F.lit(name).alias("source")) for name, rows in sources.items()]
    of = {name: F.col("source") == name for name in sources}
    found = reduce(DataFrame.union, tagged).groupBy("student_id").agg(
        *[F.when(F.count_if(of[name]) > 0, F.array_sort(F.collect_set(F.when(of[name], F.col("score"))))).alias(name)
          for name in sources]
    )
    first, *others = sources
    agree = reduce(lambda a, b: a & b, [F.coalesce(F.col(first) == F.col(other), F.lit(False)) for other in others])
    return found.where(~agree)
