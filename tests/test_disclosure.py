"""Hidden grade counts against all tables that agree with what is shown."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from markbook.plans import lines


def _settled(table, hidden) -> set:
    """The hidden cells that have one possible value, found by trying all tables with the shown sums."""
    cells = [(i, j) for i, row in enumerate(table) for j in range(len(row)) if hidden[i][j]]
    rows = [sum(x for x, h in zip(row, hide) if h) for row, hide in zip(table, hidden)]
    columns = [sum(row[j] for row, hide in zip(table, hidden) if hide[j]) for j in range(len(table[0]))]
    values = defaultdict(set)

    def fill(at, chosen, rows, columns):
        if at == len(cells):
            if not any(rows) and not any(columns):
                for cell, x in zip(cells, chosen):
                    values[cell].add(x)
            return
        i, j = cells[at]
        last = at + 1 == len(cells) or cells[at + 1][0] != i
        for x in range(rows[i] if last else 0, min(rows[i], columns[j]) + 1):
            fill(at + 1, [*chosen, x], rows[:i] + [rows[i] - x] + rows[i + 1 :], columns[:j] + [columns[j] - x] + columns[j + 1 :])

    fill(0, [], rows, columns)
    return {cell for cell in cells if len(values[cell]) == 1}


def test_published_counts_are_right(spark, sf_mid):
    bands = ["excellent", "good", "medium", "passing", "failed"]
    true = defaultdict(lambda: dict.fromkeys(bands, 0))
    for r in lines.derive_class_id(spark, sf_mid).collect():
        band = next(b for b, least in zip(bands, (90, 80, 70, 60, -(2**31))) if r["score"] >= least)
        for class_id in (r["class_id"], None):
            true[r["student_id"][:8], class_id][band] += 1
    got = lines.publishable_grades(spark, sf_mid).collect()
    assert len({tuple(r)[:3] for r in got}) == len(got) > 0
    for r in got:
        own = true[r["cohort"], r["class_id"]]
        assert r["n_students"] == sum(own.values()) and (r["level"] == "total") == (r["class_id"] is None)
        assert all(r[b] == own[b] or r[b] is None and r["level"] == "class" for b in bands)
        assert r["level"] == "total" or all(r[b] is None for b in bands if 0 < own[b] < 5)
    cohorts = {r["cohort"] for r in got}
    assert sum(key[0] in cohorts for key in true) == len(got)
