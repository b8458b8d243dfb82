-- Truncated mean of the truncated class averages; no row when nothing is scored.
WITH s AS (SELECT sum(score)::BIGINT AS t, count(*)::BIGINT AS n FROM exam_scores
           WHERE score IS NOT NULL GROUP BY class_id),
a AS (SELECT (CASE WHEN t >= 0 THEN t // n ELSE -((-t) // n) END)::HUGEINT AS avg FROM s)
SELECT (CASE WHEN sum(avg) >= 0 THEN sum(avg) // count(*) ELSE -((-sum(avg)) // count(*)) END)::BIGINT
       AS avg_of_class_avgs
FROM a HAVING count(*) > 0
