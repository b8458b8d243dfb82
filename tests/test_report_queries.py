"""Report layouts and report readers against their SQL statements."""

from __future__ import annotations

import pytest

from markbook.plans import archive, archive_sql
from tests.compare import assert_same

NAMES = [
    "read_class_stats_report",
    "read_class_grades_report",
    "order_report",
    "overall_stats_from_reports",
    "overall_grades_from_reports",
    "format_class_stats",
    "format_overall_stats",
    "format_class_grades",
    "format_overall_grades",
    "write_report",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, name):
    df = getattr(archive, name)(spark, sf_mid)
    assert_same(df, sf_mid, getattr(archive_sql, name.upper()))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(archive, name)(spark, odd)
    assert_same(df, odd, getattr(archive_sql, name.upper()))
