"""SQL statements (DuckDB dialect) stating what the ``score_lines`` queries return.

They run over views named after the tables and serve as an independent check
of the DataFrame plans in ``lines.py``.
"""

# Rows of the current copy of each file, cleaned, tokenised and given a status.
VALIDATED_LINES = r"""
WITH latest AS (SELECT source_file, max(file_time) AS ft FROM score_lines GROUP BY source_file),
cur AS (SELECT l.* FROM score_lines l JOIN latest m ON l.source_file = m.source_file AND l.file_time = m.ft),
c1 AS (SELECT *, CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v0 FROM cur),
c2 AS (SELECT *, CASE WHEN ends_with(v0, chr(13)) THEN substr(v0, 1, length(v0) - 1) ELSE v0 END AS line FROM c1),
tk AS (SELECT *, list_filter(string_split(line, ' '), lambda x: x <> '') AS tok FROM c2),
f AS (SELECT *, tok[1] AS t1, tok[2] AS t2,
             CASE WHEN regexp_full_match(tok[3], '[+-]?[0-9]+') THEN TRY_CAST(tok[3] AS INTEGER) END AS sc
      FROM tk),
v AS (SELECT source_file, file_time, value, line, t1, t2, sc,
             CASE WHEN line = '' THEN 'blank'
                  WHEN len(tok) < 3 THEN 'missing_field'
                  WHEN length(t1) < 10 THEN 'short_id'
                  WHEN sc IS NULL THEN 'bad_score'
                  WHEN sc < 0 OR sc > 100 THEN 'out_of_range'
                  WHEN regexp_matches(t1, '[,:|]') OR regexp_matches(t2, '[,:|]') THEN 'reserved_char'
                  ELSE 'ok' END AS status
      FROM f),
rec AS (SELECT t1 AS student_id, t2 AS name, sc AS score, substr(t1, 9, 2) AS class_id, source_file
        FROM v WHERE status IN ('ok', 'out_of_range', 'reserved_char'))
"""

# Current lines as stored, with their file.
SCAN_SCORE_FILES = VALIDATED_LINES + "SELECT value, source_file FROM v"

# Current lines with cleaned text and status.
VALIDATE_SCORES = VALIDATED_LINES + "SELECT source_file, line, status FROM v"

# Parsed records of the current lines.
PARSE_SCORES = VALIDATED_LINES + "SELECT student_id, name, score, source_file FROM rec"

# Parsed records with their class.
DERIVE_CLASS_ID = VALIDATED_LINES + "SELECT student_id, name, score, class_id FROM rec"

# Lines that would stop a strict job.
QUARANTINE_BAD_LINES = VALIDATED_LINES + (
    "SELECT source_file, line, status FROM v WHERE status IN ('missing_field', 'short_id', 'bad_score')"
)

# Lines per file and status.
LINE_STATUS_SUMMARY = VALIDATED_LINES + (
    "SELECT source_file, status, count(*)::BIGINT AS n_lines FROM v GROUP BY source_file, status"
)

# Records whose class differs from the number in their file's name.
MISFILED_RECORDS = VALIDATED_LINES + r"""
, r2 AS (SELECT *, TRY_CAST(regexp_extract(source_file, '(^|/)file([0-9]+)\.txt$', 2) AS INTEGER) AS file_class
         FROM rec)
SELECT source_file, student_id, name, score, class_id, file_class FROM r2
WHERE NOT regexp_full_match(class_id, '[0-9]{2}') OR TRY_CAST(class_id AS INTEGER) <> file_class
"""

# Student ids in two or more records.
DUPLICATE_RECORDS = VALIDATED_LINES + """
SELECT student_id, count(*)::BIGINT AS n_records, count(DISTINCT score)::BIGINT AS n_scores,
       count(DISTINCT source_file)::BIGINT AS n_files
FROM rec GROUP BY student_id HAVING count(*) >= 2
"""

# Changed line counts between consecutive copies of each file.
FILE_REDELIVERY_CHANGES = """
WITH counts AS (SELECT source_file, file_time, value, count(*) AS n FROM score_lines
                GROUP BY source_file, file_time, value),
copies AS (SELECT DISTINCT source_file, file_time FROM score_lines),
pairs AS (SELECT source_file, file_time,
                 lag(file_time) OVER (PARTITION BY source_file ORDER BY file_time) AS prev_time FROM copies),
p AS (SELECT * FROM pairs WHERE prev_time IS NOT NULL),
a AS (SELECT p.source_file, p.file_time, c.value, c.n FROM p JOIN counts c
      ON c.source_file = p.source_file AND c.file_time = p.file_time),
b AS (SELECT p.source_file, p.file_time, c.value, c.n FROM p JOIN counts c
      ON c.source_file = p.source_file AND c.file_time = p.prev_time)
SELECT coalesce(a.source_file, b.source_file) AS source_file, coalesce(a.file_time, b.file_time) AS file_time,
       coalesce(a.value, b.value) AS value, coalesce(b.n, 0)::BIGINT AS n_before, coalesce(a.n, 0)::BIGINT AS n_after
FROM a FULL OUTER JOIN b ON a.source_file = b.source_file AND a.file_time = b.file_time AND a.value = b.value
WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)
"""

_HOLDER = "{'class_id': class_id, 'student_id': student_id, 'name': name}"
_ORDER = "ORDER BY class_id NULLS FIRST, student_id NULLS FIRST, name NULLS FIRST"


def _group_stats(key: str) -> str:
    return f"""
, s AS (SELECT {key} AS k, count(*)::BIGINT AS n, sum(score)::BIGINT AS t, max(score) AS mx, min(score) AS mn
        FROM rec GROUP BY {key})
SELECT s.k AS {key}, s.n AS n_students, s.t AS score_sum,
       (CASE WHEN s.t >= 0 THEN s.t // s.n ELSE -((-s.t) // s.n) END)::BIGINT AS avg_score,
       s.mx AS max_score,
       (SELECT list({_HOLDER} {_ORDER}) FROM rec WHERE rec.{key} = s.k AND rec.score = s.mx) AS max_holders,
       s.mn AS min_score,
       (SELECT list({_HOLDER} {_ORDER}) FROM rec WHERE rec.{key} = s.k AND rec.score = s.mn) AS min_holders
FROM s
"""


# Per-class summaries with holders.
CLASS_STATS_FROM_FILES = VALIDATED_LINES + _group_stats("class_id")

# Per-file summaries with holders.
CLASS_STATS_BY_FILE = VALIDATED_LINES + _group_stats("source_file")

# Overall summary with holders.
OVERALL_STATS_FROM_FILES = VALIDATED_LINES + f"""
, s AS (SELECT class_id, sum(score)::BIGINT AS t, count(*)::BIGINT AS n FROM rec GROUP BY class_id),
a AS (SELECT count(*)::BIGINT AS n_classes, sum(n)::BIGINT AS n_students,
             sum((CASE WHEN t >= 0 THEN t // n ELSE -((-t) // n) END)::HUGEINT) AS sa, sum(t) AS st FROM s),
e AS (SELECT max(score) AS mx, min(score) AS mn FROM rec)
SELECT a.n_classes, a.n_students,
       (CASE WHEN sa >= 0 THEN sa // n_classes ELSE -((-sa) // n_classes) END)::BIGINT AS avg_of_class_avgs,
       st::DOUBLE / n_students AS student_avg,
       e.mx AS max_score, (SELECT list({_HOLDER} {_ORDER}) FROM rec WHERE score = e.mx) AS max_holders,
       e.mn AS min_score, (SELECT list({_HOLDER} {_ORDER}) FROM rec WHERE score = e.mn) AS min_holders
FROM a, e WHERE a.n_classes > 0
"""

_BANDS = """
       count(*) FILTER (WHERE score >= 90)::BIGINT AS excellent,
       count(*) FILTER (WHERE score >= 80 AND score < 90)::BIGINT AS good,
       count(*) FILTER (WHERE score >= 70 AND score < 80)::BIGINT AS medium,
       count(*) FILTER (WHERE score >= 60 AND score < 70)::BIGINT AS passing,
       count(*) FILTER (WHERE score < 60)::BIGINT AS failed"""

# Band counts per class plus a total row.
GRADE_DISTRIBUTION_ROLLUP = VALIDATED_LINES + f"""
SELECT 'class' AS level, class_id, {_BANDS} FROM rec GROUP BY class_id
UNION ALL
SELECT 'total' AS level, NULL AS class_id, {_BANDS} FROM rec HAVING count(*) > 0
"""

# Band counts per file.
GRADE_DISTRIBUTION_BY_FILE = VALIDATED_LINES + f"SELECT source_file, {_BANDS} FROM rec GROUP BY source_file"

# Parsed records of every delivered copy (not only current ones), as CTE ``allrec``.
_ALL_COPIES = VALIDATED_LINES.replace(
    "cur AS (SELECT l.* FROM score_lines l JOIN latest m ON l.source_file = m.source_file AND l.file_time = m.ft)",
    "cur AS (SELECT * FROM score_lines)",
).replace(
    "rec AS (SELECT t1 AS student_id, t2 AS name, sc AS score, substr(t1, 9, 2) AS class_id, source_file",
    "rec AS (SELECT t1 AS student_id, t2 AS name, sc AS score, substr(t1, 9, 2) AS class_id, source_file, file_time",
)

# Students whose sorted scores differ between consecutive copies of a file.
SCORE_CHANGES_BETWEEN_COPIES = _ALL_COPIES + """
, per AS (SELECT source_file, file_time, student_id, list_sort(list(score)) AS scores FROM rec
          GROUP BY source_file, file_time, student_id),
copies AS (SELECT DISTINCT source_file, file_time FROM score_lines),
pairs AS (SELECT source_file, file_time,
                 lag(file_time) OVER (PARTITION BY source_file ORDER BY file_time) AS prev_time FROM copies),
p AS (SELECT * FROM pairs WHERE prev_time IS NOT NULL),
a AS (SELECT p.source_file, p.file_time, c.student_id, c.scores FROM p JOIN per c
      ON c.source_file = p.source_file AND c.file_time = p.file_time),
b AS (SELECT p.source_file, p.file_time, c.student_id, c.scores FROM p JOIN per c
      ON c.source_file = p.source_file AND c.file_time = p.prev_time)
SELECT coalesce(a.source_file, b.source_file) AS source_file, coalesce(a.file_time, b.file_time) AS file_time,
       coalesce(a.student_id, b.student_id) AS student_id,
       coalesce(b.scores, []::INTEGER[]) AS scores_before, coalesce(a.scores, []::INTEGER[]) AS scores_after
FROM a FULL OUTER JOIN b ON a.source_file = b.source_file AND a.file_time = b.file_time
                        AND a.student_id = b.student_id
WHERE coalesce(b.scores, []::INTEGER[]) <> coalesce(a.scores, []::INTEGER[])
"""

# Count, sum, truncated average and extremes per year, unit and class.
CLASS_STATS_BY_UNIT = VALIDATED_LINES + r"""
, u AS (SELECT *, regexp_extract(source_file, '(^|/)([^/]+)/([^/]+)/[^/]+$', 2) AS year,
               regexp_extract(source_file, '(^|/)([^/]+)/([^/]+)/[^/]+$', 3) AS unit FROM rec)
SELECT year, unit, class_id, count(*)::BIGINT AS n_students, sum(score)::BIGINT AS score_sum,
       (CASE WHEN sum(score) >= 0 THEN sum(score) // count(*) ELSE -((-sum(score)) // count(*)) END)::BIGINT
         AS avg_score,
       max(score) AS max_score, min(score) AS min_score
FROM u GROUP BY year, unit, class_id
"""

# Every record with its place in its class and over all classes.
STUDENT_RANKINGS = VALIDATED_LINES + """
SELECT student_id, name, score, class_id,
       rank() OVER (PARTITION BY class_id ORDER BY score DESC)::BIGINT AS class_rank,
       count(*) OVER (PARTITION BY class_id)::BIGINT AS class_size,
       rank() OVER (ORDER BY score DESC)::BIGINT AS overall_rank
FROM rec
"""

_TRUNCATED_AVERAGE = "(CASE WHEN sum(score) >= 0 THEN sum(score) // count(*) ELSE -((-sum(score)) // count(*)) END)::BIGINT"

# Class statistics at every midnight, each computed anew from the copies that counted then.
CLASS_STATS_AS_OF = _ALL_COPIES + f"""
, bounds AS (SELECT min(file_time) AS lo, max(file_time) AS hi FROM score_lines),
moments AS (SELECT unnest(generate_series(date_trunc('day', lo), date_trunc('day', hi) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS as_of,
                   lo, hi FROM bounds),
m AS (SELECT as_of FROM moments WHERE as_of >= lo AND as_of - INTERVAL 1 DAY < hi),
copies AS (SELECT DISTINCT source_file, file_time FROM score_lines),
held AS (SELECT as_of, source_file, max(file_time) AS file_time FROM m JOIN copies ON file_time <= as_of
         GROUP BY as_of, source_file),
r AS (SELECT as_of, substr(student_id, 9, 2) AS class_id, score FROM held JOIN rec USING (source_file, file_time)),
x AS (SELECT *, max(score) OVER w AS mx, min(score) OVER w AS mn FROM r WINDOW w AS (PARTITION BY as_of, class_id))
SELECT as_of, class_id, count(*)::BIGINT AS n_students, sum(score)::BIGINT AS score_sum, {_TRUNCATED_AVERAGE} AS avg_score,
       max(score) AS max_score, count(*) FILTER (WHERE score = mx)::BIGINT AS n_max,
       min(score) AS min_score, count(*) FILTER (WHERE score = mn)::BIGINT AS n_min
FROM x GROUP BY as_of, class_id
"""

# Deliveries in order of time, cut where more than 30 minutes lie between two.
DELIVERY_SESSIONS = """
WITH copies AS (SELECT source_file, file_time, count(*) AS n FROM score_lines GROUP BY source_file, file_time),
cut AS (SELECT *, coalesce(file_time - lag(file_time) OVER (ORDER BY file_time) > INTERVAL 30 MINUTE, true)::INT AS starts
        FROM copies),
burst AS (SELECT *, sum(starts) OVER (ORDER BY file_time) AS burst FROM cut)
SELECT min(file_time) AS first_delivery, max(file_time) AS last_delivery, count(*)::BIGINT AS n_copies,
       list_sort(list_distinct(list(source_file))) AS files, sum(n)::BIGINT AS n_lines
FROM burst GROUP BY burst
"""

# All pairs of students of each re-delivered copy, compared one by one.
RANKING_AGREEMENT = _ALL_COPIES + """
, one AS (SELECT source_file, file_time, student_id, min(score)::BIGINT AS s FROM rec
          GROUP BY source_file, file_time, student_id HAVING count(DISTINCT score) = 1),
copies AS (SELECT DISTINCT source_file, file_time FROM score_lines),
p AS (SELECT * FROM (SELECT *, lag(file_time) OVER (PARTITION BY source_file ORDER BY file_time) AS earlier FROM copies)
      WHERE earlier IS NOT NULL),
st AS (SELECT p.source_file, p.file_time, a.student_id, b.s AS x, a.s AS y
       FROM p JOIN one a ON a.source_file = p.source_file AND a.file_time = p.file_time
              JOIN one b ON b.source_file = p.source_file AND b.file_time = p.earlier AND b.student_id = a.student_id),
q AS (SELECT source_file, file_time, count(*) FILTER (WHERE sign(a.x - b.x) * sign(a.y - b.y) > 0)::BIGINT AS agree,
             count(*) FILTER (WHERE sign(a.x - b.x) * sign(a.y - b.y) < 0)::BIGINT AS differ,
             count(*) FILTER (WHERE a.x <> b.x)::DOUBLE * count(*) FILTER (WHERE a.y <> b.y) AS divisor
      FROM st a JOIN st b USING (source_file, file_time) WHERE a.student_id < b.student_id GROUP BY source_file, file_time),
c AS (SELECT source_file, file_time, count(*)::BIGINT AS n FROM st GROUP BY source_file, file_time)
SELECT p.source_file, p.file_time, coalesce(n, 0) AS n_students, coalesce(agree, 0) AS n_agree, coalesce(differ, 0) AS n_differ,
       (agree - differ) / sqrt(nullif(divisor, 0)) AS tau
FROM p LEFT JOIN c USING (source_file, file_time) LEFT JOIN q USING (source_file, file_time)
"""

# The lines of each refiled score file, in order.
REFILE_SCORE_RECORDS = VALIDATED_LINES + r"""
, filed AS (SELECT regexp_replace(source_file, '[^/]*$', '') || 'file' || class_id::INTEGER || '.txt' AS source_file,
               student_id, name, score FROM rec WHERE regexp_full_match(class_id, '[0-9]{2}'))
SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY student_id, name, score))::INTEGER AS line_no,
       student_id || ' ' || name || ' ' || score AS line FROM filed
"""

# Students whose distinct scores are not the same in all three sources.
RECONCILE_SCORE_SOURCES = VALIDATED_LINES + """
, a AS (SELECT student_id, 1 AS s, score FROM rec UNION ALL SELECT student_id, 2, score FROM exam_scores
        UNION ALL SELECT student_id, 3, score FROM score_feed),
g AS (SELECT student_id, s, coalesce(list_sort(list(DISTINCT score) FILTER (WHERE score IS NOT NULL)), []::INTEGER[]) AS scores
      FROM a GROUP BY student_id, s),
p AS (SELECT student_id, any_value(scores) FILTER (WHERE s = 1) AS file_scores, any_value(scores) FILTER (WHERE s = 2) AS exam_scores,
             any_value(scores) FILTER (WHERE s = 3) AS feed_scores FROM g GROUP BY student_id)
SELECT * FROM p WHERE NOT coalesce(file_scores = exam_scores AND exam_scores = feed_scores, false)
"""
