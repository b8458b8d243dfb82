-- Every scored record at the highest score of the whole table.
SELECT class_id, student_id, name, score FROM exam_scores
WHERE score = (SELECT max(score) FROM exam_scores)
