"""Expressions for holder lists: the records tied at an extreme score.

A holder is ``struct(class_id, student_id, name)``. Lists are sorted by class,
id, then name in code-point order with nulls first, which is what ``sort_array``
does on structs of strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _named(c: Column | str, name: str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).alias(name)


def holder(class_id: Column | str = "class_id", student_id: Column | str = "student_id",
           name: Column | str = "name") -> Column:
    """One holder: ``struct(class_id, student_id, name)``."""
    return F.struct(_named(class_id, "class_id"), _named(student_id, "student_id"), _named(name, "name"))


def collect_holders(condition: Column, value: Column | None = None) -> Column:
    """Aggregate: the sorted list of holders of the rows where ``condition`` holds."""
    value = holder() if value is None else value
    return F.sort_array(F.collect_list(F.when(condition, value)))


def merge_holder_lists(lists: Column) -> Column:
    """Flatten an array of holder lists into one sorted list."""
    return F.sort_array(F.flatten(lists))


def _item(x: Column) -> Column:
    return F.concat(x["student_id"], F.lit(" "), F.coalesce(x["name"], F.lit("")))


def holders_text(holders: Column) -> Column:
    """``id name`` items joined by ``|``: the holder field of a class report line."""
    return F.array_join(F.transform(holders, _item), "|")


def grouped_holders_text(holders: Column) -> Column:
    """Holders grouped by class: items joined by ``|`` within a class and by
    `` | `` between classes, as the overall report prints them. The list must be
    sorted by class first."""
    def piece(x: Column, i: Column) -> Column:
        prev = F.get(holders, i - 1)
        sep = (F.when(i == 0, F.lit(""))
               .when(x["class_id"].eqNullSafe(prev["class_id"]), F.lit("|"))
               .otherwise(F.lit(" | ")))
        return F.concat(sep, _item(x))
    return F.array_join(F.transform(holders, piece), "")
