"""Random class score files, generated as a Spark job.

Class ``i`` (1-based) gets ``i`` students, or ``class_size`` each when given.
A student id is the cohort prefix, the class and the sequence number, each
zero-padded to its width; names are 2 or 3 capital letters; scores are
uniform on 0..100 inclusive. Every random choice is a seeded hash of the
student's (class, sequence) key, so the same seed gives the same rows however
the job is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COHORT = "20150106"


def _draw(seed: int, cls, seq, tag: str, n: int) -> F.Column:
    """A uniform integer in 0..n-1 for one student and one purpose."""
    return F.pmod(F.xxhash64(F.lit(seed), cls, seq, F.lit(tag)), F.lit(n)).cast("int")


def generate_scores(spark: SparkSession, n_classes: int = 19, class_size: int | None = None, seed: int = 42,
                    class_width: int = 2, seq_width: int = 2) -> DataFrame:
    """Score records ``student_id, name, score, class_id`` for ``n_classes`` classes."""
    largest = class_size if class_size is not None else n_classes
    if n_classes >= 10 ** class_width or largest >= 10 ** seq_width:
        raise ValueError("class or sequence number does not fit its id width")
    classes = spark.range(1, n_classes + 1).select(F.col("id").cast("int").alias("cls"))
    size = F.lit(class_size) if class_size is not None else F.col("cls")
    students = classes.select("cls", F.explode(F.sequence(F.lit(1), size)).alias("seq"))
    cls, seq = F.col("cls"), F.col("seq")
    letters = [F.chr(F.lit(65) + _draw(seed, cls, seq, f"letter{k}", 26)) for k in range(3)]
    name = F.when(_draw(seed, cls, seq, "length", 2) == 0, F.concat(*letters[:2])).otherwise(F.concat(*letters))
    class_id = F.lpad(cls.cast("string"), class_width, "0")
    return students.select(
        F.concat(F.lit(COHORT), class_id, F.lpad(seq.cast("string"), seq_width, "0")).alias("student_id"),
        name.alias("name"),
        _draw(seed, cls, seq, "score", 101).alias("score"),
        class_id.alias("class_id"),
    )


def write_score_files(scores: DataFrame, path: str) -> None:
    """Write one text file per class, ``<student_id> <name> <score>`` per line,
    under ``path/file=file<class>/``, which the score file scan reads back."""
    lines = scores.select(
        F.concat(F.lit("file"), F.col("class_id").cast("int").cast("string")).alias("file"),
        F.concat_ws(" ", "student_id", "name", F.col("score").cast("string")).alias("value"),
        "student_id",
    )
    (lines.repartition("file").sortWithinPartitions("file", "student_id").select("file", "value")
     .write.partitionBy("file").text(path))
