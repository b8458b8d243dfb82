-- Class count, record count, both averages, the overall extremes and all their holders.
WITH c AS (SELECT * FROM exam_scores WHERE score IS NOT NULL),
s AS (SELECT class_id, sum(score)::BIGINT AS t, count(*)::BIGINT AS n FROM c GROUP BY class_id),
a AS (SELECT count(*)::BIGINT AS n_classes, sum(n)::BIGINT AS n_students,
             sum((CASE WHEN t >= 0 THEN t // n ELSE -((-t) // n) END)::HUGEINT) AS sa, sum(t) AS st
      FROM s),
e AS (SELECT max(score) AS mx, min(score) AS mn FROM c)
SELECT a.n_classes, a.n_students,
       (CASE WHEN sa >= 0 THEN sa // n_classes ELSE -((-sa) // n_classes) END)::BIGINT AS avg_of_class_avgs,
       st::DOUBLE / n_students AS student_avg,
       e.mx AS max_score,
       (SELECT list({'class_id': class_id, 'student_id': student_id, 'name': name}
                    ORDER BY class_id NULLS FIRST, student_id NULLS FIRST, name NULLS FIRST)
        FROM c WHERE score = e.mx) AS max_holders,
       e.mn AS min_score,
       (SELECT list({'class_id': class_id, 'student_id': student_id, 'name': name}
                    ORDER BY class_id NULLS FIRST, student_id NULLS FIRST, name NULLS FIRST)
        FROM c WHERE score = e.mn) AS min_holders
FROM a, e WHERE a.n_classes > 0
