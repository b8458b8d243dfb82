"""Writing reports per run and in order, read back line for line."""

from __future__ import annotations

import os

from markbook.operators import reports


def test_reads_a_line_with_very_many_holders(spark):
    from markbook.sources.reports import read_class_stats_report

    holders = "|".join(f"2015010601{i:06d} N{i}" for i in range(100_000))
    line = f"01\tclass01,max:{holders}:90,min:201501060101 AB:5,avg:50"
    rows = spark.createDataFrame([(line, "report")], "value string, source_file string")
    assert [len(r["max_holders"]) for r in read_class_stats_report(rows).collect()] == [100_000]
