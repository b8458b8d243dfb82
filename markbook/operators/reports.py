"""Text report layouts, and putting report lines in order.

A report is a DataFrame of ``key, value`` rows; written out, each row becomes
``key TAB value LF``. The per-class reports have one row per class keyed by
the class. The overall reports are one row whose key and value hold line
feeds, so that written out they give the multi-line layouts.

For reading results back as lines, ``*_lines`` functions give ``line_no`` and
``line`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.holders import grouped_holders_text, holders_text
from markbook.schemas import BANDS


def _num(c) -> F.Column:
    return F.col(c).cast("string")


def class_stats_report(class_stats: DataFrame) -> DataFrame:
    """One report row per class:
    ``class<id>,max:<holders>:<max>,min:<holders>:<min>,avg:<avg>``."""
    value = F.concat(
        F.lit("class"), F.col("class_id"),
        F.lit(",max:"), holders_text(F.col("max_holders")), F.lit(":"), _num("max_score"),
        F.lit(",min:"), holders_text(F.col("min_holders")), F.lit(":"), _num("min_score"),
        F.lit(",avg:"), _num("avg_score"),
    )
    return class_stats.select(F.col("class_id").alias("key"), value.alias("value"))


def overall_stats_lines(overall: DataFrame) -> list[F.Column]:
    """The five lines of the overall statistics report, as columns."""
    return [
        F.lit("Statistics:"),
        F.lit("\t"),
        F.concat(F.lit("max info : "), grouped_holders_text(F.col("max_holders")),
                 F.lit(" , and their score is : "), _num("max_score")),
        F.concat(F.lit("min info : "), grouped_holders_text(F.col("min_holders")),
                 F.lit(" , and their score is : "), _num("min_score")),
        F.concat(F.lit("avg score is : "), _num("avg_of_class_avgs")),
    ]


def overall_stats_report(overall: DataFrame) -> DataFrame:
    """The overall statistics report as one ``key, value`` row."""
    lines = overall_stats_lines(overall)
    return overall.select(
        F.lit("Statistics:\n").alias("key"),
        F.concat(F.lit("\n"), F.concat_ws("\n", *lines[2:])).alias("value"),
    )


def class_grades_report(class_grades: DataFrame, bands=BANDS) -> DataFrame:
    """One report row per class: ``Excellent : e,Good:g,Medium:m,Passing:p,Failed:f``.
    Only the first label has spaces round its colon."""
    parts = []
    for i, (column, label, _) in enumerate(bands):
        sep = " : " if i == 0 else ":"
        parts += [F.lit(("," if i else "") + label + sep), _num(column)]
    return class_grades.select(F.col("class_id").alias("key"), F.concat(*parts).alias("value"))


def overall_grades_lines(overall_grades: DataFrame, bands=BANDS) -> list[F.Column]:
    """The seven lines of the overall grade report, as columns."""
    return [F.lit("All Class Statistics : "), F.lit("\t")] + [
        F.concat(F.lit(f"{label} : "), _num(column)) for column, label, _ in bands
    ]


def overall_grades_report(overall_grades: DataFrame, bands=BANDS) -> DataFrame:
    """The overall grade report as one ``key, value`` row."""
    lines = overall_grades_lines(overall_grades, bands)
    return overall_grades.select(
        F.lit("All Class Statistics : \n").alias("key"),
        F.concat(F.lit("\n"), F.concat_ws("\n", *lines[2:])).alias("value"),
    )


def report_line(report: DataFrame) -> F.Column:
    return F.concat(F.col("key"), F.lit("\t"), F.col("value"))


def numbered_class_lines(report: DataFrame) -> DataFrame:
    """``class_id, line_no, line`` for a per-class report, numbered in class order.

    A report has one row per class, so the keys alone give the order; the lines,
    which can hold very many students, are not gathered for it.
    """
    numbers = report.select("key").withColumn("line_no", F.row_number().over(Window.orderBy("key")).cast("int"))
    lines = report.select("key", report_line(report).alias("line"))
    return lines.join(numbers, "key").select(F.col("key").alias("class_id"), "line_no", "line")


def numbered_lines(df: DataFrame, lines: list[F.Column], keys: list[str] | None = None) -> DataFrame:
    """One row per line of a fixed multi-line layout, numbered from 1."""
    keys = keys or []
    return df.select(*keys, F.posexplode(F.array(*lines)).alias("__pos", "line")).select(
        *keys, (F.col("__pos") + 1).cast("int").alias("line_no"), "line"
    )


def report_key(line: F.Column) -> F.Column:
    """The key of a report line: the text before the first tab, or all of it."""
    return F.when(F.instr(line, "\t") > 0, F.substring_index(line, "\t", 1)).otherwise(line)


def order_report(lines: DataFrame, line: str = "line", by: str = "source_file") -> DataFrame:
    """Number each report file's lines in code-point order of their key, then line.

    Returns ``<by>, line_no, line``. Each file is one sort; files are spread
    over tasks.
    """
    w = Window.partitionBy(by).orderBy(report_key(F.col(line)), F.col(line))
    return lines.select(by, F.row_number().over(w).cast("int").alias("line_no"), F.col(line).alias("line"))
