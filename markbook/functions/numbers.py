"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero, as SQL ``a div b`` (-7 div 2 is -3)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.call_function("div", a, b)
