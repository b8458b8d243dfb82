"""The score file generator: sizes, value ranges, reproducibility, round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from markbook.plans import jobs
from markbook.sources.generate import generate_scores, write_score_files


def test_shape_and_ranges(spark):
    df = generate_scores(spark, seed=7)
    rows = df.collect()
    assert len(rows) == 190
    sizes = {r["class_id"]: 0 for r in rows}
    for r in rows:
        sizes[r["class_id"]] += 1
        assert 0 <= r["score"] <= 100
        assert 2 <= len(r["name"]) <= 3 and r["name"].isupper() and r["name"].isalpha()
        assert r["student_id"][8:10] == r["class_id"]
    assert sizes == {f"{i:02d}": i for i in range(1, 20)}


def test_same_rows_whatever_the_partitioning(spark):
    a = sorted(tuple(r) for r in generate_scores(spark, seed=3).collect())
    b = sorted(tuple(r) for r in generate_scores(spark, seed=3).repartition(4).collect())
    assert a == b
    assert a != sorted(tuple(r) for r in generate_scores(spark, seed=4).collect())


def test_width_is_checked(spark):
    with pytest.raises(ValueError):
        generate_scores(spark, n_classes=100)


def test_written_files_feed_the_statistics_job(spark, scratch):
    scores = generate_scores(spark, n_classes=5, class_size=30, seed=1)
    src = os.path.join(scratch, "files")
    write_score_files(scores, src)
    out = os.path.join(scratch, "out")
    jobs.run_statistics(spark, src, out)
    lines = jobs.written_reports(spark, jobs.STATISTICS, out).where(F.col("report") == "out").collect()
    assert [r["line"].split("\t")[0] for r in sorted(lines, key=lambda r: r["line_no"])] == \
        ["01", "02", "03", "04", "05"]


def test_generated_files_land_whole(spark, scratch):
    from collections import Counter

    from markbook.plans import ingest

    scores = generate_scores(spark, n_classes=6, class_size=40, seed=11)
    src = os.path.join(scratch, "files")
    write_score_files(scores, src)
    table = os.path.join(scratch, "landed")
    ingest.ingest_score_files(spark, src, table)
    landed = Counter(tuple(r) for r in ingest.landed_rows(spark, table).select(
        "student_id", "name", "score", "class_id").collect())
    assert landed == Counter(tuple(r) for r in scores.collect())
    # Landing the same folder again changes nothing.
    ingest.ingest_score_files(spark, src, table)
    assert ingest.landed_rows(spark, table).count() == 240


def test_job_command_line_usage():
    assert jobs.main(["unknown", "a", "b"]) == 2
    assert jobs.main(["statistics"]) == 2
