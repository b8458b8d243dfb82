-- Every record with its grade band; null score, null band.
SELECT *, CASE WHEN score IS NULL THEN NULL WHEN score >= 90 THEN 'Excellent' WHEN score >= 80 THEN 'Good'
               WHEN score >= 70 THEN 'Medium' WHEN score >= 60 THEN 'Passing' ELSE 'Failed' END AS band
FROM exam_scores
