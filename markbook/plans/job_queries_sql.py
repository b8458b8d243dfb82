"""SQL statements (DuckDB dialect) stating the report lines the two jobs write
over the ``score_lines`` table: ``report, line_no, line``."""

from markbook.plans.lines_sql import VALIDATED_LINES

_ITEM = "student_id || ' ' || coalesce(name, '')"
_ITEM_ORDER = "ORDER BY student_id, name"

# Lines of the class report ('out') and the overall report ('out2').
RUN_STATISTICS = VALIDATED_LINES + f"""
, s AS (SELECT class_id, count(*)::BIGINT AS n, sum(score)::BIGINT AS t, max(score) AS mx, min(score) AS mn
        FROM rec GROUP BY class_id),
h AS (SELECT s.class_id, s.n, s.t, s.mx, s.mn,
             coalesce(string_agg({_ITEM}, '|' {_ITEM_ORDER}) FILTER (WHERE rec.score = s.mx), '') AS mh,
             coalesce(string_agg({_ITEM}, '|' {_ITEM_ORDER}) FILTER (WHERE rec.score = s.mn), '') AS nh
      FROM s JOIN rec ON rec.class_id = s.class_id GROUP BY s.class_id, s.n, s.t, s.mx, s.mn),
cl AS (SELECT class_id, class_id || chr(9) || 'class' || class_id || ',max:' || mh || ':' || mx::VARCHAR
               || ',min:' || nh || ':' || mn::VARCHAR || ',avg:'
               || (CASE WHEN t >= 0 THEN t // n ELSE -((-t) // n) END)::VARCHAR AS line FROM h),
a AS (SELECT count(*) AS k, sum((CASE WHEN t >= 0 THEN t // n ELSE -((-t) // n) END)::HUGEINT) AS sa FROM s),
e AS (SELECT max(score) AS mx, min(score) AS mn FROM rec),
hx AS (SELECT class_id, string_agg({_ITEM}, '|' {_ITEM_ORDER}) AS txt FROM rec, e WHERE score = e.mx GROUP BY class_id),
hn AS (SELECT class_id, string_agg({_ITEM}, '|' {_ITEM_ORDER}) AS txt FROM rec, e WHERE score = e.mn GROUP BY class_id),
tx AS (SELECT string_agg(txt, ' | ' ORDER BY class_id) AS txt FROM hx),
tn AS (SELECT string_agg(txt, ' | ' ORDER BY class_id) AS txt FROM hn),
ov AS (
  SELECT 1 AS line_no, 'Statistics:' AS line FROM a WHERE k > 0
  UNION ALL SELECT 2, chr(9) FROM a WHERE k > 0
  UNION ALL SELECT 3, 'max info : ' || tx.txt || ' , and their score is : ' || e.mx::VARCHAR FROM a, e, tx WHERE k > 0
  UNION ALL SELECT 4, 'min info : ' || tn.txt || ' , and their score is : ' || e.mn::VARCHAR FROM a, e, tn WHERE k > 0
  UNION ALL SELECT 5, 'avg score is : ' || (CASE WHEN sa >= 0 THEN sa // k ELSE -((-sa) // k) END)::BIGINT::VARCHAR
            FROM a WHERE k > 0)
SELECT 'out' AS report, (row_number() OVER (ORDER BY class_id, line))::INTEGER AS line_no, line FROM cl
UNION ALL
SELECT 'out2' AS report, line_no::INTEGER AS line_no, line FROM ov
"""

# Lines of the class grade report ('out3') and the overall grade report ('out4').
RUN_DISTRIBUTION = VALIDATED_LINES + """
, b AS (SELECT class_id,
               count(*) FILTER (WHERE score >= 90) AS e, count(*) FILTER (WHERE score >= 80 AND score < 90) AS g,
               count(*) FILTER (WHERE score >= 70 AND score < 80) AS m, count(*) FILTER (WHERE score >= 60 AND score < 70) AS p,
               count(*) FILTER (WHERE score < 60) AS f
        FROM rec GROUP BY class_id),
cl AS (SELECT class_id, class_id || chr(9) || 'Excellent : ' || e::VARCHAR || ',Good:' || g::VARCHAR || ',Medium:'
              || m::VARCHAR || ',Passing:' || p::VARCHAR || ',Failed:' || f::VARCHAR AS line FROM b),
t AS (SELECT count(*) AS k, sum(e) AS e, sum(g) AS g, sum(m) AS m, sum(p) AS p, sum(f) AS f FROM b),
ov AS (
  SELECT 1 AS line_no, 'All Class Statistics : ' AS line FROM t WHERE k > 0
  UNION ALL SELECT 2, chr(9) FROM t WHERE k > 0
  UNION ALL SELECT 3, 'Excellent : ' || e::BIGINT::VARCHAR FROM t WHERE k > 0
  UNION ALL SELECT 4, 'Good : ' || g::BIGINT::VARCHAR FROM t WHERE k > 0
  UNION ALL SELECT 5, 'Medium : ' || m::BIGINT::VARCHAR FROM t WHERE k > 0
  UNION ALL SELECT 6, 'Passing : ' || p::BIGINT::VARCHAR FROM t WHERE k > 0
  UNION ALL SELECT 7, 'Failed : ' || f::BIGINT::VARCHAR FROM t WHERE k > 0)
SELECT 'out3' AS report, (row_number() OVER (ORDER BY class_id, line))::INTEGER AS line_no, line FROM cl
UNION ALL
SELECT 'out4' AS report, line_no::INTEGER AS line_no, line FROM ov
"""

# Rows of the landed table: the parsed records of the current copies.
INGEST_SCORE_FILES = VALIDATED_LINES + "SELECT student_id, name, score, class_id, source_file FROM rec"
