"""Column expressions for score lines: cleaning, tokens and line status.

A score line is ``<student_id> <name> <score>``. Fields are separated by runs of
the space character U+0020 only; tabs and other white space belong to tokens.
Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Line statuses, in the order they are tested. The first that applies wins.
BLANK = "blank"
MISSING_FIELD = "missing_field"
SHORT_ID = "short_id"
BAD_SCORE = "bad_score"
OUT_OF_RANGE = "out_of_range"
RESERVED_CHAR = "reserved_char"
OK = "ok"
STATUSES = (BLANK, MISSING_FIELD, SHORT_ID, BAD_SCORE, OUT_OF_RANGE, RESERVED_CHAR, OK)

# Lines with these statuses cannot be turned into a record and stop a strict job.
FATAL_STATUSES = (MISSING_FIELD, SHORT_ID, BAD_SCORE)
# Lines with these statuses become records.
KEPT_STATUSES = (OK, OUT_OF_RANGE, RESERVED_CHAR)

MIN_ID_LENGTH = 10
# An integer: optional sign, then ASCII digits only. \z, not $, so that a
# trailing carriage return is not taken for a line end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Characters that break the report layouts when they occur in an id or a name.
RESERVED_PATTERN = r"[,:|]"


def strip_bom(value: Column) -> Column:
    """Remove one leading byte order mark (U+FEFF)."""
    return F.when(value.startswith(BOM), value.substr(F.lit(2), F.length(value))).otherwise(value)


def clean_line(value: Column) -> Column:
    """Remove one leading U+FEFF and one trailing carriage return; nothing else."""
    v = strip_bom(value)
    return F.when(v.endswith("\r"), v.substr(F.lit(1), F.length(v) - 1)).otherwise(v)


def tokens(line: Column) -> Column:
    """Maximal runs of characters other than U+0020, as an array."""
    return F.array_remove(F.split(line, " "), "")


def line_status(line: Column, toks: Column | None = None) -> Column:
    """Status naming the first problem of a cleaned line (see ``STATUSES``).

    ``toks`` is the line's token array when already computed; pass it as a
    column so that the split runs once per line.
    """
    toks = tokens(line) if toks is None else toks
    n = F.size(toks)
    sid = F.get(toks, 0)
    name = F.get(toks, 1)
    raw_score = F.get(toks, 2)
    score = F.when(raw_score.rlike(INTEGER_PATTERN), raw_score.try_cast("int"))
    return (
        F.when(line == "", F.lit(BLANK))
        .when(n < 3, F.lit(MISSING_FIELD))
        .when(F.length(sid) < MIN_ID_LENGTH, F.lit(SHORT_ID))
        .when(score.isNull(), F.lit(BAD_SCORE))
        .when((score < 0) | (score > 100), F.lit(OUT_OF_RANGE))
        .when(sid.rlike(RESERVED_PATTERN) | name.rlike(RESERVED_PATTERN), F.lit(RESERVED_CHAR))
        .otherwise(F.lit(OK))
    )


def score_value(token: Column) -> Column:
    """Integer value of a score token, null unless it is a 32-bit integer."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("int"))


def id_class(student_id: Column, start: int = 9, length: int = 2) -> Column:
    """Class key cut from a student id: ``length`` code points from 1-based ``start``.

    Null when the id is too short to hold the whole key, so a short id never
    yields a short key.
    """
    return F.when(F.length(student_id) >= start + length - 1, F.substring(student_id, start, length))
