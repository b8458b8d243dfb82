"""The two report jobs: statistics and grade distribution.

Each job reads score lines, keeps the current copy of each file, sets aside
the lines that cannot be parsed, and runs two stages:

1. per-class results, written as a typed table (``<folder>_stage``) and then as a
   one-file text report into the output folder; lines that cannot be parsed go to
   ``<folder>_quarantine``;
2. the overall report, computed from that stored first stage and written to a
   second folder.

The statistics job writes ``<out>`` and ``<out>2``; the distribution job
``<out>3`` and ``<out>4``. A fresh run refuses existing output folders. A
resumed run reuses a committed first stage (both folders have Spark's
``_SUCCESS`` marker), replaces an uncommitted second folder through Spark's
overwrite mode, and leaves committed output untouched.

Command line::

    python -m markbook.plans.jobs statistics <input folder> <output folder>
    python -m markbook.plans.jobs distribution <input folder> <output folder>
    spark-submit --py-files markbook.zip markbook/plans/jobs.py statistics <input folder> <output folder>
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook.operators import grades, records, reports, rollups, stats
from markbook.operators.joins import summaries_released
from markbook.sources import files
from markbook.functions.text import id_class, score_value
from markbook.sources.fs import exists, fresh_dir, is_complete
from markbook.sources.partitioned import remove_own_folder

# Endings of the folders beside the class report.
STAGE = "_stage"
QUARANTINE = "_quarantine"


@dataclass(frozen=True)
class ReportJob:
    """A two-stage report job: per-class results, then an overall roll-up."""

    name: str
    class_suffix: str
    overall_suffix: str
    per_class: Callable[[DataFrame], DataFrame]
    class_report: Callable[[DataFrame], DataFrame]
    overall_report: Callable[[DataFrame], DataFrame]

    def folders(self, out: str) -> tuple[str, str]:
        out = out.rstrip("/")
        return out + self.class_suffix, out + self.overall_suffix


def _overall_statistics(stage: DataFrame) -> DataFrame:
    return reports.overall_stats_report(rollups.overall_from_class_summaries(stage))


def _overall_grades(stage: DataFrame) -> DataFrame:
    return reports.overall_grades_report(grades.totals_of_classes(stage))


STATISTICS = ReportJob(
    name="statistics",
    class_suffix="",
    overall_suffix="2",
    per_class=stats.class_stats,
    class_report=reports.class_stats_report,
    overall_report=_overall_statistics,
)

DISTRIBUTION = ReportJob(
    name="distribution",
    class_suffix="3",
    overall_suffix="4",
    per_class=grades.class_grade_distribution,
    class_report=reports.class_grades_report,
    overall_report=_overall_grades,
)


PARSED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("class_id", T.StringType()),
    T.StructField("kind", T.StringType()),
])


def _parse_once(spark: SparkSession, lines: DataFrame) -> str:
    """Parse the current copies once into a columnar table in the shared
    checkpoint folder: records have ``kind`` ``record``, lines to set aside
    ``quarantine``. Every later pass scans only the columns it needs.

    The kind is a plain column: folders per kind would make each task sort all its rows first."""
    path = fresh_dir(spark, "parsed-lines")
    tok = records.tokenized_lines(records.current_copies(lines)).where(F.col("status") != "blank")
    keep = F.col("status").isin(*records.KEPT_STATUSES)
    toks = F.col("__tok")
    student_id = F.when(keep, F.get(toks, 0))
    tok.select(
        "source_file",
        F.when(~keep, F.col("line")).alias("line"),
        "status",
        student_id.alias("student_id"),
        F.when(keep, F.get(toks, 1)).alias("name"),
        F.when(keep, score_value(F.get(toks, 2))).alias("score"),
        id_class(student_id).alias("class_id"),
        F.when(keep, F.lit("record")).otherwise(F.lit("quarantine")).alias("kind"),
    ).write.parquet(path)
    return path


def _first_stage(spark: SparkSession, job: ReportJob, lines: DataFrame, folder: str) -> bool:
    """Write what is missing of the typed results, the quarantine and the text
    report, in this order; returns whether anything was missing.

    A folder without its commit marker was half written and is replaced; a
    committed one is left as it is.
    """
    stage, quarantine = folder + STAGE, folder + QUARANTINE
    missing = [f for f in (stage, quarantine, folder) if not is_complete(spark, f)]
    with summaries_released():
        if stage in missing or quarantine in missing:
            parsed_path = _parse_once(spark, lines)
            parsed = spark.read.schema(PARSED).parquet(parsed_path)
            if stage in missing:
                recs = parsed.where(F.col("kind") == "record").select("student_id", "name", "score", "class_id")
                job.per_class(recs).write.mode("overwrite").parquet(stage)
            if quarantine in missing:
                parsed.where(F.col("kind") == "quarantine").select("source_file", "line", "status").write.mode(
                    "overwrite").parquet(quarantine)
            remove_own_folder(spark, parsed_path)
        if folder in missing:
            files.write_report(job.class_report(spark.read.parquet(stage)), folder, mode="overwrite")
    return bool(missing)


def _second_stage(spark: SparkSession, job: ReportJob, class_folder: str, folder: str, mode: str) -> None:
    stage = spark.read.parquet(class_folder + STAGE)
    with summaries_released():
        files.write_report(job.overall_report(stage), folder, mode=mode)


def run(spark: SparkSession, job: ReportJob, lines: DataFrame, out: str) -> None:
    """Run ``job`` over ``lines`` (value, source_file, file_time) into new folders."""
    class_folder, overall_folder = job.folders(out)
    for folder in (class_folder, class_folder + STAGE, class_folder + QUARANTINE, overall_folder):
        if exists(spark, folder):
            raise FileExistsError(f"output folder already exists: {folder}")
    _first_stage(spark, job, lines, class_folder)
    _second_stage(spark, job, class_folder, overall_folder, "errorifexists")


def run_first_stage(spark: SparkSession, job: ReportJob, lines: DataFrame, out: str) -> None:
    """Run only the first stage of ``job`` (as a run stopped after it would leave)."""
    class_folder, _ = job.folders(out)
    if exists(spark, class_folder):
        raise FileExistsError(f"output folder already exists: {class_folder}")
    _first_stage(spark, job, lines, class_folder)


def first_stage_complete(spark: SparkSession, job: ReportJob, out: str) -> bool:
    class_folder, _ = job.folders(out)
    return all(is_complete(spark, class_folder + end) for end in (STAGE, QUARANTINE, ""))


def resume(spark: SparkSession, job: ReportJob, lines: DataFrame, out: str) -> list[str]:
    """Finish an interrupted run of ``job``; returns the stages it ran.

    A committed first stage is reused, not recomputed; an uncommitted folder is
    replaced, never appended to; committed folders are left as they are.
    """
    class_folder, overall_folder = job.folders(out)
    ran = []
    if _first_stage(spark, job, lines, class_folder):
        ran.append("class")
    if not is_complete(spark, overall_folder):
        _second_stage(spark, job, class_folder, overall_folder, "overwrite")
        ran.append("overall")
    return ran


def written_reports(spark: SparkSession, job: ReportJob, out: str) -> DataFrame:
    """The lines of both written reports: ``report, line_no, line``.

    ``report`` names the folder by its suffix, as ``out``, ``out2``, ``out3``
    or ``out4``.
    """
    class_folder, overall_folder = job.folders(out)
    parts = []
    for folder, suffix in ((class_folder, job.class_suffix), (overall_folder, job.overall_suffix)):
        parts.append(files.read_written_lines(spark, folder).select(
            F.lit("out" + suffix).alias("report"), "line_no", "line"))
    return parts[0].unionByName(parts[1])


def run_statistics(spark: SparkSession, src: str, out: str) -> None:
    """Statistics job over the score files under ``src``."""
    run(spark, STATISTICS, files.scan_score_files(spark, src), out)


def run_distribution(spark: SparkSession, src: str, out: str) -> None:
    """Grade distribution job over the score files under ``src``."""
    run(spark, DISTRIBUTION, files.scan_score_files(spark, src), out)


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in ("statistics", "distribution"):
        print("usage: markbook.plans.jobs statistics|distribution <input folder> <output folder>", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"markbook-{argv[0]}").getOrCreate()
    job = STATISTICS if argv[0] == "statistics" else DISTRIBUTION
    run(spark, job, files.scan_score_files(spark, argv[1]), argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
