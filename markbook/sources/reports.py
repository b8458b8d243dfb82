"""Reading stored report lines back into typed rows.

Both readers take a DataFrame of report lines (``value``, ``source_file``),
remove one leading byte order mark, skip empty lines and give every other
line a ``parsed`` flag. ``read_*`` keeps the parsed lines; ``rejected_*``
gives the others, with their file, to be set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.text import strip_bom

# A class statistics line: key, tab, 'class' and text without comma, then the
# maximum, minimum (each a holder list and a score) and the average.
CLASS_STATS_LINE = (
    r"^([^\t]*)\tclass[^,]*,max:([^:]*):(-?[0-9]+),min:([^:]*):(-?[0-9]+),avg:(-?[0-9]+)\z"
)
# A holder list: empty, or 'id name' items joined by '|', where neither part
# holds a space, ',', ':' or '|'. The repetition never gives back what it matched,
# so a list of any length needs no deep recursion.
HOLDER_LIST = r"^(?:[^ ,:|]+ [^ ,:|]+(?:\|[^ ,:|]+ [^ ,:|]+)*+)?\z"


def _clean(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", strip_bom(F.col("value"))).where(F.col("line") != "")


def _holders(key: F.Column, text: F.Column) -> F.Column:
    items = F.split(text, r"\|")
    structs = F.transform(
        items,
        lambda x: F.struct(
            key.alias("class_id"),
            F.substring_index(x, " ", 1).alias("student_id"),
            F.substring_index(x, " ", -1).alias("name"),
        ),
    )
    return F.when(text == "", F.array().cast("array<struct<class_id:string,student_id:string,name:string>>")).otherwise(
        F.sort_array(structs)
    )


def parse_class_stats_report(lines: DataFrame) -> DataFrame:
    """Class statistics report lines with their typed fields and a ``parsed`` flag."""
    df = _clean(lines)
    line = F.col("line")

    def g(i):
        return F.regexp_extract(line, CLASS_STATS_LINE, i)

    df = df.withColumn("__ok", line.rlike(CLASS_STATS_LINE))
    df = df.select(
        "*",
        g(1).alias("class_id"),
        g(2).alias("__max_h"),
        g(3).try_cast("int").alias("max_score"),
        g(4).alias("__min_h"),
        g(5).try_cast("int").alias("min_score"),
        g(6).try_cast("bigint").alias("avg_score"),
    )
    parsed = (
        F.col("__ok")
        & F.col("__max_h").rlike(HOLDER_LIST)
        & F.col("__min_h").rlike(HOLDER_LIST)
        & F.col("max_score").isNotNull()
        & F.col("min_score").isNotNull()
        & F.col("avg_score").isNotNull()
    )
    key = F.col("class_id")
    return df.select(
        "source_file",
        "line",
        F.coalesce(parsed, F.lit(False)).alias("parsed"),
        key.alias("class_id"),
        F.lit(None).cast("bigint").alias("n_students"),
        F.lit(None).cast("bigint").alias("score_sum"),
        "avg_score",
        "max_score",
        F.when(parsed, _holders(key, F.col("__max_h"))).alias("max_holders"),
        "min_score",
        F.when(parsed, _holders(key, F.col("__min_h"))).alias("min_holders"),
    )


def read_class_stats_report(lines: DataFrame) -> DataFrame:
    """Typed class summaries from report lines; count and sum are null."""
    return parse_class_stats_report(lines).where("parsed").drop("parsed", "line")


def rejected_class_stats_lines(lines: DataFrame) -> DataFrame:
    """Class statistics report lines that do not parse, with their file."""
    return parse_class_stats_report(lines).where(~F.col("parsed")).select("source_file", "line")


GRADE_COLUMNS = ["excellent", "good", "medium", "passing", "failed"]


def parse_class_grades_report(lines: DataFrame) -> DataFrame:
    """Grade report lines with five counts taken by position and a ``parsed`` flag.

    The text after the first tab splits on ',' into exactly five parts; each
    must hold ':' and, after it, ASCII digits with spaces round them. The parts and
    the counts come out of one-row generators, so that a line is split and read once, not for
    every test of a part.
    """
    df = _clean(lines)
    line = F.col("line")
    has_tab = F.instr(line, "\t") > 0
    rest = F.when(has_tab, F.substring(line, F.instr(line, "\t") + 1, 2147483647))
    parts = F.split(rest, ",")
    class_id = F.when(has_tab, F.substring_index(line, "\t", 1))
    df = df.select("*", F.inline(F.array(F.struct(class_id.alias("class_id"), parts.alias("__p")))))

    def count_of(i):
        part = F.get(F.col("__p"), i)
        after = F.when(F.instr(part, ":") > 0, F.trim(F.substring(part, F.instr(part, ":") + 1, 2147483647)))
        return F.when(after.rlike(r"^[0-9]+\z"), after.try_cast("bigint"))

    counts = [count_of(i).alias(c) for i, c in enumerate(GRADE_COLUMNS)]
    df = df.select("source_file", "line", "class_id", F.size("__p").alias("__n"), F.inline(F.array(F.struct(*counts))))
    parsed = F.col("class_id").isNotNull() & (F.col("__n") == 5)
    for c in GRADE_COLUMNS:
        parsed = parsed & F.col(c).isNotNull()
    return df.select("source_file", "line", F.coalesce(parsed, F.lit(False)).alias("parsed"), "class_id", *GRADE_COLUMNS)


def read_class_grades_report(lines: DataFrame) -> DataFrame:
    """Five band counts per parsed grade report line."""
    return parse_class_grades_report(lines).where("parsed").drop("parsed", "line")


def rejected_class_grades_lines(lines: DataFrame) -> DataFrame:
    """Grade report lines that do not parse, with their file."""
    return parse_class_grades_report(lines).where(~F.col("parsed")).select("source_file", "line")
