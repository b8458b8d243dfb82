"""SQL statements (DuckDB dialect) stating what the streaming jobs maintain once
the whole stream has been read."""

from markbook.plans.lines_sql import CLASS_STATS_FROM_FILES, GRADE_DISTRIBUTION_ROLLUP, VALIDATED_LINES

# The landed rows: records of the current copies.
STREAM_INGEST_SCORE_FILES = VALIDATED_LINES + "SELECT student_id, name, score, class_id, source_file FROM rec"

# Per-class statistics over the current copies.
STREAM_CLASS_STATS = CLASS_STATS_FROM_FILES

# Per-class band counts and their total over the current copies.
STREAM_GRADE_DISTRIBUTION = GRADE_DISTRIBUTION_ROLLUP

# Lines and delivered copies per status over every delivered row.
STREAM_LINE_STATUS_COUNTS = (
    VALIDATED_LINES.replace(
        "cur AS (SELECT l.* FROM score_lines l JOIN latest m ON l.source_file = m.source_file AND l.file_time = m.ft)",
        "cur AS (SELECT * FROM score_lines)",
    )
    + "SELECT status, count(*)::BIGINT AS n_lines, count(DISTINCT (source_file, file_time))::BIGINT AS n_files "
    + "FROM v GROUP BY status"
)

# Records, scored records and absences per UTC day and class.
STREAM_DAILY_CLASS_COUNTS = """
SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, class_id, count(*)::BIGINT AS n_records,
       count(score)::BIGINT AS n_scored, count(*) FILTER (WHERE score IS NULL)::BIGINT AS n_absent
FROM exam_scores GROUP BY ALL
"""

# Holders of the overall highest and lowest scores.
STREAM_OVERALL_EXTREMES = """
SELECT 'max' AS extreme, class_id, student_id, name, score FROM exam_scores
WHERE score = (SELECT max(score) FROM exam_scores)
UNION ALL
SELECT 'min' AS extreme, class_id, student_id, name, score FROM exam_scores
WHERE score = (SELECT min(score) FROM exam_scores)
"""

# Each student's scored record that comes last by time, arrival, score and class.
STREAM_LATEST_SCORES = """
SELECT student_id, class_id, score, recorded_at, arrived_at FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY recorded_at DESC, arrived_at DESC, score DESC,
                                 class_id DESC NULLS LAST) AS place
    FROM score_feed WHERE score IS NOT NULL) WHERE place = 1
"""
