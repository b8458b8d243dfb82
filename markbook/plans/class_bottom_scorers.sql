-- Every scored record at the lowest score of its class.
WITH c AS (SELECT * FROM exam_scores WHERE score IS NOT NULL),
m AS (SELECT class_id, min(score) AS mn FROM c GROUP BY class_id)
SELECT c.class_id, c.student_id, c.name, c.score
FROM c JOIN m ON c.class_id IS NOT DISTINCT FROM m.class_id AND c.score = m.mn
