"""From raw score lines to typed records.

``lines`` DataFrames have ``value`` (the line as read), ``source_file`` and,
for delivered copies, ``file_time``. A file name may be delivered more than
once; only its current copy, the rows with the greatest ``file_time``, counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.bands import band_label
from markbook.functions.text import (
    FATAL_STATUSES,
    KEPT_STATUSES,
    clean_line,
    id_class,
    line_status,
    score_value,
    tokens,
)
from markbook.operators.joins import join_summary


def current_copies(lines: DataFrame) -> DataFrame:
    """Keep the rows of the latest copy of each file name.

    The latest delivery time per file is a partial aggregate (one row per file
    per task). The lines are then semi-joined to it: broadcast when the file
    list is small, otherwise a shuffled join whose hot files adaptive execution
    splits.
    """
    latest = lines.groupBy("source_file").agg(F.max("file_time").alias("file_time"))
    return join_summary(lines, latest, ["source_file", "file_time"], how="left_semi")


def tokenized_lines(lines: DataFrame) -> DataFrame:
    """Cleaned line (``line``), its tokens (``__tok``) and its ``status``.

    The line and its tokens come out of a one-row generator. Filters on the
    status are then stopped above it by the optimizer, instead of being pushed
    down with the token split inlined into every branch of the status test,
    so the split runs once per line.
    """
    cleaned = clean_line(F.col("value"))
    split = F.inline(F.array(F.struct(cleaned.alias("line"), tokens(cleaned).alias("__tok"))))
    return (
        lines.select("*", split)
        .withColumn("status", line_status(F.col("line"), F.col("__tok")))
    )


def validate_scores(lines: DataFrame) -> DataFrame:
    """Give each line a status naming its first problem.

    Adds ``line`` (``value`` without one leading U+FEFF and one trailing
    carriage return) and ``status``; keeps the other input columns.
    """
    return tokenized_lines(lines).drop("__tok")


def _fields(validated: DataFrame) -> DataFrame:
    toks = F.col("__tok")
    return (
        validated.withColumn("student_id", F.get(toks, 0))
        .withColumn("name", F.get(toks, 1))
        .withColumn("score", score_value(F.get(toks, 2)))
        .drop("__tok")
    )


def parse_scores(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Split lines into ``student_id``, ``name`` and integer ``score``.

    Blank lines are skipped. Lines with a fatal status (missing field, short
    id, bad score) are dropped with ``on_error='drop'``; with ``'fail'`` the
    job fails on the first one. Out-of-range scores and reserved characters
    are kept. Returns ``student_id, name, score, source_file`` plus
    ``file_time`` when the input has it.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    validated = tokenized_lines(lines)
    if on_error == "fail":
        validated = validated.where(
            F.assert_true(~F.col("status").isin(*FATAL_STATUSES),
                          F.concat(F.lit("unparsable score line: "), F.col("line"))).isNull()
        )
    extra = ["file_time"] if "file_time" in lines.columns else []
    return records_of_tokenized(validated, extra)


def records_of_tokenized(tokenized: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The records of lines from ``tokenized_lines`` whose status keeps them."""
    kept = _fields(tokenized.where(F.col("status").isin(*KEPT_STATUSES)))
    return kept.select("student_id", "name", "score", "source_file", *(extra or []))


def derive_class_id(records: DataFrame, start: int = 9, length: int = 2) -> DataFrame:
    """Add ``class_id``: characters ``start``..``start+length-1`` of the id, as text."""
    return records.withColumn("class_id", id_class(F.col("student_id"), start, length))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """The lines that would stop a strict job, with their file and status."""
    return (
        validate_scores(lines)
        .where(F.col("status").isin(*FATAL_STATUSES))
        .select("source_file", "line", "status")
    )


def assign_grade_band(scores: DataFrame) -> DataFrame:
    """Add ``band``: Excellent, Good, Medium, Passing or Failed; null for no score."""
    return scores.withColumn("band", band_label(F.col("score")))


def records_from_lines(lines: DataFrame, current_only: bool = True) -> DataFrame:
    """Current copies, parsed, with their class: the input of the file-based summaries."""
    if current_only and "file_time" in lines.columns:
        lines = current_copies(lines)
    return derive_class_id(parse_scores(lines))
