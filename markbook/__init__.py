"""Score analytics on Spark.

Grouped score records (students in classes) are read from text score files,
typed exam exports or archived reports, validated, and summarised per group and
overall: counts, sums, truncated averages, highest and lowest scores with every
tied holder, and head counts per grade band. Every operator is a function from
DataFrame to DataFrame made of built-in Spark expressions, so Catalyst plans the
work and it runs distributed.

Layout:

* ``functions``  column expressions (line cleaning, status, bands, holders)
* ``sources``    readers and writers: tables, score files, report files
* ``operators``  DataFrame-to-DataFrame operators
* ``plans``      end-to-end jobs and the per-table queries
* ``streaming``  Structured Streaming versions of the ingest and summaries
"""

from markbook.schemas import BANDS, HOLDER, HOLDERS

__all__ = ["BANDS", "HOLDER", "HOLDERS"]
