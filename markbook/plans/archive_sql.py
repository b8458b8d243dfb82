"""SQL statements (DuckDB dialect) stating what the report queries return.

They run over views named after the tables and serve as an independent check
of the DataFrame plans in ``archive.py``.
"""

_CLEAN = """CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END"""

_LINE_RE = r"([^\t]*)\tclass[^,]*,max:([^:]*):(-?[0-9]+),min:([^:]*):(-?[0-9]+),avg:(-?[0-9]+)"
_LIST_RE = r"(?:[^ ,:|]+ [^ ,:|]+(?:\|[^ ,:|]+ [^ ,:|]+)*)?"
_HOLDERS_T = "STRUCT(class_id VARCHAR, student_id VARCHAR, name VARCHAR)[]"


def _holder_list(text: str) -> str:
    return (
        f"CASE WHEN {text} = '' THEN []::{_HOLDERS_T} ELSE list_sort(list_transform(string_split({text}, '|'), "
        f"lambda x: {{'class_id': k, 'student_id': split_part(x, ' ', 1), 'name': split_part(x, ' ', 2)}})) END"
    )


# Parsed lines of the class statistics reports, as CTE ``r``.
_PARSED_CLASS_REPORTS = f"""
WITH l AS (SELECT source_file, {_CLEAN} AS line FROM class_reports),
m AS (SELECT source_file, line, regexp_extract(line, '^{_LINE_RE}$', ['k', 'mh', 'mx', 'nh', 'mn', 'av']) AS g
      FROM l WHERE line <> '' AND regexp_full_match(line, '{_LINE_RE}')),
p AS (SELECT source_file, g.k AS k, g.mh AS mh, TRY_CAST(g.mx AS INTEGER) AS mx, g.nh AS nh,
             TRY_CAST(g.mn AS INTEGER) AS mn, TRY_CAST(g.av AS BIGINT) AS av FROM m),
r AS (SELECT source_file, k AS class_id, NULL::BIGINT AS n_students, NULL::BIGINT AS score_sum, av AS avg_score,
             mx AS max_score, {_holder_list('mh')} AS max_holders, mn AS min_score, {_holder_list('nh')} AS min_holders
      FROM p
      WHERE mx IS NOT NULL AND mn IS NOT NULL AND av IS NOT NULL
        AND regexp_full_match(mh, '{_LIST_RE}') AND regexp_full_match(nh, '{_LIST_RE}'))
"""

# Typed class summaries read back from class statistics report lines.
READ_CLASS_STATS_REPORT = _PARSED_CLASS_REPORTS + "SELECT * FROM r"

# One overall summary per class statistics report file.
OVERALL_STATS_FROM_REPORTS = _PARSED_CLASS_REPORTS + """
, s AS (SELECT source_file, count(*)::BIGINT AS n, sum(avg_score::HUGEINT) AS sa, max(max_score) AS mx,
               min(min_score) AS mn FROM r GROUP BY source_file)
SELECT s.source_file, s.n AS n_classes,
       (CASE WHEN sa >= 0 THEN sa // n ELSE -((-sa) // n) END)::BIGINT AS avg_of_class_avgs,
       s.mx AS max_score,
       (SELECT list_sort(flatten(list(r.max_holders))) FROM r WHERE r.source_file = s.source_file
          AND r.max_score = s.mx) AS max_holders,
       s.mn AS min_score,
       (SELECT list_sort(flatten(list(r.min_holders))) FROM r WHERE r.source_file = s.source_file
          AND r.min_score = s.mn) AS min_holders
FROM s
"""

# Parsed lines of the grade reports, as CTE ``g``.
_PARSED_GRADE_REPORTS = f"""
WITH l AS (SELECT source_file, {_CLEAN} AS line FROM grade_reports),
t AS (SELECT source_file, line, strpos(line, chr(9)) AS p FROM l WHERE line <> ''),
s AS (SELECT source_file, substr(line, 1, p - 1) AS class_id, string_split(substr(line, p + 1), ',') AS parts
      FROM t WHERE p > 0),
v AS (SELECT source_file, class_id, len(parts) AS n,
             list_transform(parts, lambda x: CASE WHEN strpos(x, ':') > 0
                                              THEN trim(substr(x, strpos(x, ':') + 1), ' ') END) AS vals FROM s),
c AS (SELECT source_file, class_id, n,
             CASE WHEN regexp_full_match(vals[1], '[0-9]+') THEN TRY_CAST(vals[1] AS BIGINT) END AS excellent,
             CASE WHEN regexp_full_match(vals[2], '[0-9]+') THEN TRY_CAST(vals[2] AS BIGINT) END AS good,
             CASE WHEN regexp_full_match(vals[3], '[0-9]+') THEN TRY_CAST(vals[3] AS BIGINT) END AS medium,
             CASE WHEN regexp_full_match(vals[4], '[0-9]+') THEN TRY_CAST(vals[4] AS BIGINT) END AS passing,
             CASE WHEN regexp_full_match(vals[5], '[0-9]+') THEN TRY_CAST(vals[5] AS BIGINT) END AS failed
      FROM v),
g AS (SELECT source_file, class_id, excellent, good, medium, passing, failed FROM c
      WHERE n = 5 AND excellent IS NOT NULL AND good IS NOT NULL AND medium IS NOT NULL
        AND passing IS NOT NULL AND failed IS NOT NULL)
"""

# Band counts read back from grade report lines.
READ_CLASS_GRADES_REPORT = _PARSED_GRADE_REPORTS + "SELECT * FROM g"

# Band totals per grade report file.
OVERALL_GRADES_FROM_REPORTS = _PARSED_GRADE_REPORTS + """
SELECT source_file, count(*)::BIGINT AS n_classes, sum(excellent)::BIGINT AS excellent, sum(good)::BIGINT AS good,
       sum(medium)::BIGINT AS medium, sum(passing)::BIGINT AS passing, sum(failed)::BIGINT AS failed
FROM g GROUP BY source_file
"""

# Each class report file's lines in order of their key, then line.
ORDER_REPORT = f"""
WITH l AS (SELECT source_file, {_CLEAN} AS line FROM class_reports)
SELECT source_file,
       row_number() OVER (PARTITION BY source_file
                          ORDER BY CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1)
                                        ELSE line END, line)::INTEGER AS line_no,
       line
FROM l WHERE line <> ''
"""

_REPORTED = "WITH c AS (SELECT * FROM exam_scores WHERE score IS NOT NULL AND class_id IS NOT NULL)"
_ITEM = "student_id || ' ' || coalesce(name, '')"
_ITEM_ORDER = "ORDER BY student_id NULLS FIRST, name NULLS FIRST"

# Class statistics report lines over the exam scores.
FORMAT_CLASS_STATS = _REPORTED + f"""
, s AS (SELECT class_id, count(*)::BIGINT AS n, sum(score)::BIGINT AS t, max(score) AS mx, min(score) AS mn
        FROM c GROUP BY class_id),
h AS (SELECT s.class_id, s.n, s.t, s.mx, s.mn,
             coalesce(string_agg({_ITEM}, '|' {_ITEM_ORDER}) FILTER (WHERE c.score = s.mx), '') AS mh,
             coalesce(string_agg({_ITEM}, '|' {_ITEM_ORDER}) FILTER (WHERE c.score = s.mn), '') AS nh
      FROM s JOIN c ON c.class_id = s.class_id GROUP BY s.class_id, s.n, s.t, s.mx, s.mn),
f AS (SELECT class_id, class_id || chr(9) || 'class' || class_id || ',max:' || mh || ':' || mx::VARCHAR
               || ',min:' || nh || ':' || mn::VARCHAR || ',avg:'
               || (CASE WHEN t >= 0 THEN t // n ELSE -((-t) // n) END)::VARCHAR AS line FROM h)
SELECT class_id, row_number() OVER (ORDER BY class_id, line)::INTEGER AS line_no, line FROM f
"""

# The five lines of the overall statistics report over the exam scores.
FORMAT_OVERALL_STATS = _REPORTED + f"""
, s AS (SELECT class_id, count(*)::BIGINT AS n, sum(score)::BIGINT AS t FROM c GROUP BY class_id),
a AS (SELECT count(*) AS k, sum((CASE WHEN t >= 0 THEN t // n ELSE -((-t) // n) END)::HUGEINT) AS sa FROM s),
e AS (SELECT max(score) AS mx, min(score) AS mn FROM c),
hx AS (SELECT class_id, string_agg({_ITEM}, '|' {_ITEM_ORDER}) AS txt FROM c, e WHERE score = e.mx GROUP BY class_id),
hn AS (SELECT class_id, string_agg({_ITEM}, '|' {_ITEM_ORDER}) AS txt FROM c, e WHERE score = e.mn GROUP BY class_id),
tx AS (SELECT string_agg(txt, ' | ' ORDER BY class_id) AS txt FROM hx),
tn AS (SELECT string_agg(txt, ' | ' ORDER BY class_id) AS txt FROM hn),
lines AS (
  SELECT 1 AS line_no, 'Statistics:' AS line FROM a WHERE k > 0
  UNION ALL SELECT 2, chr(9) FROM a WHERE k > 0
  UNION ALL SELECT 3, 'max info : ' || tx.txt || ' , and their score is : ' || e.mx::VARCHAR FROM a, e, tx WHERE k > 0
  UNION ALL SELECT 4, 'min info : ' || tn.txt || ' , and their score is : ' || e.mn::VARCHAR FROM a, e, tn WHERE k > 0
  UNION ALL SELECT 5, 'avg score is : ' || (CASE WHEN sa >= 0 THEN sa // k ELSE -((-sa) // k) END)::BIGINT::VARCHAR
            FROM a WHERE k > 0)
SELECT line_no::INTEGER AS line_no, line FROM lines
"""

# Class grade report lines over the exam scores.
FORMAT_CLASS_GRADES = _REPORTED + """
, b AS (SELECT class_id,
               count(*) FILTER (WHERE score >= 90) AS e, count(*) FILTER (WHERE score >= 80 AND score < 90) AS g,
               count(*) FILTER (WHERE score >= 70 AND score < 80) AS m, count(*) FILTER (WHERE score >= 60 AND score < 70) AS p,
               count(*) FILTER (WHERE score < 60) AS f
        FROM c GROUP BY class_id),
l AS (SELECT class_id, class_id || chr(9) || 'Excellent : ' || e::VARCHAR || ',Good:' || g::VARCHAR || ',Medium:'
             || m::VARCHAR || ',Passing:' || p::VARCHAR || ',Failed:' || f::VARCHAR AS line FROM b)
SELECT class_id, row_number() OVER (ORDER BY class_id, line)::INTEGER AS line_no, line FROM l
"""

# The seven lines of the overall grade report over the exam scores.
FORMAT_OVERALL_GRADES = _REPORTED + """
, b AS (SELECT count(*) AS k,
               count(*) FILTER (WHERE score >= 90) AS e, count(*) FILTER (WHERE score >= 80 AND score < 90) AS g,
               count(*) FILTER (WHERE score >= 70 AND score < 80) AS m, count(*) FILTER (WHERE score >= 60 AND score < 70) AS p,
               count(*) FILTER (WHERE score < 60) AS f FROM c),
lines AS (
  SELECT 1 AS line_no, 'All Class Statistics : ' AS line FROM b WHERE k > 0
  UNION ALL SELECT 2, chr(9) FROM b WHERE k > 0
  UNION ALL SELECT 3, 'Excellent : ' || e::VARCHAR FROM b WHERE k > 0
  UNION ALL SELECT 4, 'Good : ' || g::VARCHAR FROM b WHERE k > 0
  UNION ALL SELECT 5, 'Medium : ' || m::VARCHAR FROM b WHERE k > 0
  UNION ALL SELECT 6, 'Passing : ' || p::VARCHAR FROM b WHERE k > 0
  UNION ALL SELECT 7, 'Failed : ' || f::VARCHAR FROM b WHERE k > 0)
SELECT line_no::INTEGER AS line_no, line FROM lines
"""

# The class grade report read back from a written folder: its lines.
WRITE_REPORT = "SELECT line FROM (" + FORMAT_CLASS_GRADES + ")"
