-- Scored records, score sum and average truncated toward zero, per class.
WITH c AS (SELECT * FROM exam_scores WHERE score IS NOT NULL),
s AS (SELECT class_id, count(*)::BIGINT AS n, sum(score)::BIGINT AS t FROM c GROUP BY class_id)
SELECT class_id, n AS n_students, t AS score_sum,
       (CASE WHEN t >= 0 THEN t // n ELSE -((-t) // n) END)::BIGINT AS avg_score
FROM s
