"""Schemas of the inputs and results, and the default grade bands."""

from __future__ import annotations

from pyspark.sql import types as T

# One holder of an extreme score.
HOLDER = T.StructType(
    [
        T.StructField("class_id", T.StringType()),
        T.StructField("student_id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)
HOLDERS = T.ArrayType(HOLDER)

# Raw lines of delivered score files.
SCORE_LINES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
    ]
)

# Typed score records exported by an exam system.
EXAM_SCORES = T.StructType(
    [
        T.StructField("student_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("class_id", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# Score records as exam rooms send them in, with the arrival of their delivery.
SCORE_FEED = T.StructType(
    [
        T.StructField("student_id", T.StringType()),
        T.StructField("class_id", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Lines of archived report files.
REPORT_LINES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Rows of the landed score table.
LANDED_SCORES = T.StructType(
    [
        T.StructField("student_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("class_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("file_bucket", T.IntegerType()),
    ]
)

CLASS_STATS_COLUMNS = [
    "class_id",
    "n_students",
    "score_sum",
    "avg_score",
    "max_score",
    "max_holders",
    "min_score",
    "min_holders",
]

# Grade bands as (column name, report label, lowest score of the band), highest
# band first. A score falls in the first band whose lowest score it reaches; the
# last band, with no lower limit, takes everything else. Excellent >= 90, Good
# 80-89, Medium 70-79, Passing 60-69, Failed below 60.
BANDS = (
    ("excellent", "Excellent", 90),
    ("good", "Good", 80),
    ("medium", "Medium", 70),
    ("passing", "Passing", 60),
    ("failed", "Failed", None),
)
BAND_COLUMNS = [b[0] for b in BANDS]
