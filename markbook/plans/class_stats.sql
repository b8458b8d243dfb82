-- One row per class: count, sum, truncated average, extremes and their sorted holders.
WITH c AS (SELECT * FROM exam_scores WHERE score IS NOT NULL),
s AS (SELECT class_id, count(*)::BIGINT AS n, sum(score)::BIGINT AS t, max(score) AS mx, min(score) AS mn
      FROM c GROUP BY class_id),
h AS (SELECT s.class_id,
             list({'class_id': c.class_id, 'student_id': c.student_id, 'name': c.name}
                  ORDER BY c.class_id NULLS FIRST, c.student_id NULLS FIRST, c.name NULLS FIRST)
               FILTER (WHERE c.score = s.mx) AS max_holders,
             list({'class_id': c.class_id, 'student_id': c.student_id, 'name': c.name}
                  ORDER BY c.class_id NULLS FIRST, c.student_id NULLS FIRST, c.name NULLS FIRST)
               FILTER (WHERE c.score = s.mn) AS min_holders
      FROM s JOIN c ON c.class_id IS NOT DISTINCT FROM s.class_id AND (c.score = s.mx OR c.score = s.mn)
      GROUP BY s.class_id)
SELECT s.class_id, s.n AS n_students, s.t AS score_sum,
       (CASE WHEN s.t >= 0 THEN s.t // s.n ELSE -((-s.t) // s.n) END)::BIGINT AS avg_score,
       s.mx AS max_score, h.max_holders, s.mn AS min_score, h.min_holders
FROM s JOIN h ON s.class_id IS NOT DISTINCT FROM h.class_id
