-- Records per grade band for each class with a scored record.
SELECT class_id,
       count(*) FILTER (WHERE score >= 90)::BIGINT AS excellent,
       count(*) FILTER (WHERE score >= 80 AND score < 90)::BIGINT AS good,
       count(*) FILTER (WHERE score >= 70 AND score < 80)::BIGINT AS medium,
       count(*) FILTER (WHERE score >= 60 AND score < 70)::BIGINT AS passing,
       count(*) FILTER (WHERE score < 60)::BIGINT AS failed
FROM exam_scores WHERE score IS NOT NULL GROUP BY class_id
