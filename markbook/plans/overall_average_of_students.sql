-- Mean of all scores as a double; no row when nothing is scored.
SELECT (sum(score)::DOUBLE / count(score)) AS student_avg
FROM exam_scores WHERE score IS NOT NULL HAVING count(*) > 0
