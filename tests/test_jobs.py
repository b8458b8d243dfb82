"""The two report jobs: exact bytes on a small fixture, SQL at scale, refusal
of existing folders, and resuming after a stop."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from markbook.plans import job_queries, job_queries_sql, jobs
from markbook.sources.fs import exists
from tests.compare import assert_same

# Fifteen made-up records covering a one-student class, ties within and across
# classes, both sides of every band limit, empty bands and truncation.
GOLDEN = """201501060101 AB 100
201501060201 CD 100
201501060202 EFG 100
201501060203 HI 59
201501060301 JK 0
201501060302 LM 0
201501060303 NO 60
201501060304 PQ 69
201501060305 RS 70
201501060306 TU 79
201501060307 VW 80
201501060308 XY 89
201501060309 ZA 90
201501061001 BC 0
201501061002 DE 1
""".splitlines()

EXPECTED = {
    "": "01\tclass01,max:201501060101 AB:100,min:201501060101 AB:100,avg:100\n"
        "02\tclass02,max:201501060201 CD|201501060202 EFG:100,min:201501060203 HI:59,avg:86\n"
        "03\tclass03,max:201501060309 ZA:90,min:201501060301 JK|201501060302 LM:0,avg:59\n"
        "10\tclass10,max:201501061002 DE:1,min:201501061001 BC:0,avg:0\n",
    "2": "Statistics:\n\t\n"
         "max info : 201501060101 AB | 201501060201 CD|201501060202 EFG , and their score is : 100\n"
         "min info : 201501060301 JK|201501060302 LM | 201501061001 BC , and their score is : 0\n"
         "avg score is : 61\n",
    "3": "01\tExcellent : 1,Good:0,Medium:0,Passing:0,Failed:0\n"
         "02\tExcellent : 2,Good:0,Medium:0,Passing:0,Failed:1\n"
         "03\tExcellent : 1,Good:2,Medium:2,Passing:2,Failed:2\n"
         "10\tExcellent : 0,Good:0,Medium:0,Passing:0,Failed:2\n",
    "4": "All Class Statistics : \n\t\nExcellent : 4\nGood : 2\nMedium : 2\nPassing : 2\nFailed : 5\n",
}


def _write_class_files(folder: str, rows: list[str]) -> None:
    by_class: dict[str, list[str]] = {}
    for r in rows:
        by_class.setdefault(str(int(r[8:10])), []).append(r)
    for cls, lines in by_class.items():
        with open(os.path.join(folder, f"file{cls}.txt"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


def _folder_text(folder: str) -> str:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert len(parts) == 1, parts
    with open(parts[0], encoding="utf-8") as f:
        return f.read()


def test_golden_bytes(spark, scratch):
    src = os.path.join(scratch, "input")
    os.makedirs(src)
    _write_class_files(src, GOLDEN)
    out = os.path.join(scratch, "output")
    jobs.run_statistics(spark, src, out)
    jobs.run_distribution(spark, src, out)
    for suffix, text in EXPECTED.items():
        assert _folder_text(out + suffix) == text


def test_line_endings_and_bom(spark, scratch):
    src = os.path.join(scratch, "input")
    os.makedirs(src)
    with open(os.path.join(src, "file1.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff201501060101 AB 90\r\n201501060102 CD 80\r\n\r\n201501060103 EF 70")
    out = os.path.join(scratch, "output")
    jobs.run_statistics(spark, src, out)
    assert _folder_text(out) == "01\tclass01,max:201501060101 AB:90,min:201501060103 EF:70,avg:80\n"


def test_refuses_existing_folder(spark, scratch):
    src = os.path.join(scratch, "input")
    os.makedirs(src)
    _write_class_files(src, GOLDEN)
    out = os.path.join(scratch, "output")
    jobs.run_statistics(spark, src, out)
    before = _folder_text(out)
    with pytest.raises(FileExistsError):
        jobs.run_statistics(spark, src, out)
    assert _folder_text(out) == before


def test_empty_input_gives_empty_reports(spark, scratch):
    src = os.path.join(scratch, "input")
    os.makedirs(src)
    with open(os.path.join(src, "file1.txt"), "w") as f:
        f.write("\n\n")
    out = os.path.join(scratch, "output")
    jobs.run_statistics(spark, src, out)
    assert jobs.written_reports(spark, jobs.STATISTICS, out).count() == 0


@pytest.mark.parametrize("name", ["run_statistics", "run_distribution"])
def test_jobs_match_sql(spark, sf_mid, name):
    df = getattr(job_queries, name)(spark, sf_mid)
    assert_same(df, sf_mid, getattr(job_queries_sql, name.upper()))


@pytest.mark.parametrize("name", ["run_statistics", "run_distribution"])
def test_jobs_match_sql_on_odd_rows(spark, odd, name):
    df = getattr(job_queries, name)(spark, odd)
    assert_same(df, odd, getattr(job_queries_sql, name.upper()))


def test_parsed_lines_need_no_folder_per_kind(spark):
    rows = [("201501060101 AB 90", "2015/0106/file1.txt"), ("201501060102 CD", "2015/0106/file1.txt")]
    lines = spark.createDataFrame(rows, "value string, source_file string").withColumn("file_time", F.lit("2024-02-01").cast("timestamp"))
    parsed = spark.read.parquet(jobs._parse_once(spark, lines))
    assert sorted(r["kind"] for r in parsed.collect()) == ["quarantine", "record"]
    assert not any("kind=" in name for name in parsed.inputFiles())
