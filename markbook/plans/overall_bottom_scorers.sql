-- Every scored record at the lowest score of the whole table.
SELECT class_id, student_id, name, score FROM exam_scores
WHERE score = (SELECT min(score) FROM exam_scores)
