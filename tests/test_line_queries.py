"""Queries over score_lines against their SQL statements."""

from __future__ import annotations

import pytest

from markbook.plans import lines, lines_sql
from tests.compare import assert_same

NAMES = [
    "scan_score_files",
    "validate_scores",
    "parse_scores",
    "derive_class_id",
    "quarantine_bad_lines",
    "line_status_summary",
    "misfiled_records",
    "duplicate_records",
    "file_redelivery_changes",
    "class_stats_from_files",
    "overall_stats_from_files",
    "grade_distribution_rollup",
    "class_stats_by_file",
    "grade_distribution_by_file",
    "score_changes_between_copies",
    "class_stats_by_unit",
    "student_rankings",
    "class_stats_as_of",
    "delivery_sessions",
    "ranking_agreement",
    "refile_score_records",
    "reconcile_score_sources",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_mid, name):
    df = getattr(lines, name)(spark, sf_mid)
    assert_same(df, sf_mid, getattr(lines_sql, name.upper()))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(lines, name)(spark, odd)
    assert_same(df, odd, getattr(lines_sql, name.upper()))
