"""Comparing students between records, units and copies of a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.operators.audit import UNIT_PATTERN, _against_previous, _consecutive_copies, _redelivered
from markbook.operators.joins import join_summary, sized
from markbook.operators.records import parse_scores


# Students that one task compares, each once for every digit of a part of its id; sorting them fits in memory.
STUDENTS_PER_TASK = 250_000


def misspelt_students(records: DataFrame, most_edits: int = 2) -> DataFrame:
    """Pairs of records that look like one student entered twice with typing errors.

    Their ids have equal length and differ in one ASCII digit, and their names are 1
    to ``most_edits`` edits apart, but no more than a third of the longer name's
    length. Records with the same id and name count once; null ids or names match nothing.
    Returns ``student_id, name, other_id, other_name, n_edits``, smaller id first.

    Two such ids agree in their first or in their second part, so each record is sent to
    the tasks of these two parts only. There, each record meets those whose ids are equal once the same
    digit is left out: at most ten ids, found by a hash and then compared exactly.
    """
    def without(text: str, first: str, last: str) -> list[F.Column]:
        return [F.substring(text, F.lit(1), F.col(first) - 1), F.substring(text, F.col(last) + 1, F.length(text))]

    students = sized(records.select("student_id", "name").dropna().distinct().where("student_id <> ''"))
    n_tasks = max(students.sparkSession.sparkContext.defaultParallelism, 2 * students.count() // STUDENTS_PER_TASK)
    cut, length = F.floor(F.length("student_id") * 0.6).cast("int"), F.length("student_id")
    parts = F.array(F.struct(F.lit(1).alias("first"), cut.alias("last")), F.struct((cut + 1).alias("first"), length.alias("last")))
    sent = students.select("*", F.inline(parts)).withColumn("rest", F.xxhash64("first", *without("student_id", "first", "last")))
    is_digit = lambda place: F.substring(F.col("student_id"), place, F.lit(1)).between("0", "9")
    places = F.filter(F.sequence(F.lit(1), length), lambda place: place.between(F.col("first"), F.col("last")) & is_digit(place))
    keyed = sent.repartition(n_tasks, "rest").select("rest", "student_id", "name", F.explode(places).alias("place"))
    keyed = keyed.withColumn("key", F.xxhash64("place", *without("student_id", "place", "place")))
    alike = F.collect_list(F.struct(F.col("student_id").alias("other_id"), F.col("name").alias("other_name")))
    met = keyed.withColumn("alike", alike.over(Window.partitionBy("rest", "key"))).where(F.size("alike") > 1)
    longest = F.greatest(F.length("name"), F.length("other_name"))
    pairs = met.select("student_id", "name", "place", F.inline("alike")).where(
        (F.col("student_id") < F.col("other_id")) & (F.abs(F.length("name") - F.length("other_name")) <= most_edits)
        & F.levenshtein("name", "other_name", most_edits).between(1, F.least(F.lit(most_edits), F.floor(longest / 3)))
        & (F.struct(*without("student_id", "place", "place")) == F.struct(*without("other_id", "place", "place")))
    )
    return pairs.select("student_id", "name", "other_id", "other_name",
                        F.levenshtein("name", "other_name", most_edits).alias("n_edits"))


# Base-2 logarithm of the number of ids that a unit's sketch keeps: the estimate's standard error is
# the root of (common students times students of both units) over that number, here 1/64 of the root of the product.
SKETCH_LOG2_SIZE = 12


def shared_students(records: DataFrame, log2_size: int = SKETCH_LOG2_SIZE) -> DataFrame:
    """Estimated number of students that each pair of units has in common.

    A unit is the middle folder of ``<year>/<unit>/file<class>.txt``; its students are the distinct ids of its
    records. Returns ``unit_a, unit_b, n_shared`` for every two units with students, zero
    where they have none in common. Counts are exact while both units together have no more
    than ``2 ** log2_size`` students.

    The records are read once, into a sketch of fixed size per unit; pairs only compare sketches,
    in a few tasks for each core however many units there are.
    """
    unit = F.regexp_extract("source_file", UNIT_PATTERN, 2)
    sketches = records.groupBy(unit.alias("unit")).agg(F.theta_sketch_agg("student_id", log2_size).alias("students"))
    sketches = sized(sketches)
    a = sketches.repartition(4 * sketches.sparkSession.sparkContext.defaultParallelism, "unit")
    b = sketches.select(F.col("unit").alias("unit_b"), F.col("students").alias("others")).coalesce(1).hint("shuffle_replicate_nl")
    common = F.theta_sketch_estimate(F.theta_intersection("students", "others"))
    return a.join(b, F.col("unit") < F.col("unit_b")).select(F.col("unit").alias("unit_a"), "unit_b", common.alias("n_shared"))


def ranking_agreement(lines: DataFrame) -> DataFrame:
    """Kendall's tau between the students' scores in a copy of a file and in the copy before it.

    Students with exactly one distinct score in both copies count. Returns per later copy
    ``source_file, file_time, n_students``, the pairs of students in the same order (``n_agree``)
    and in opposite order (``n_differ``), and ``tau``, corrected for ties and null if all students tie in a copy.

    Students are first counted by their two scores. Their pairs are then counted without
    forming them. The places of the earlier scores are written in binary; any two different
    places agree down to one digit, where the first has 0 and the second 1. So for each
    digit and what stands before it, running sums over the later score tell how many of the
    first kind lie below and above each of the second.
    """
    pairs = _consecutive_copies(lines)
    keys = ["source_file", "file_time"]
    score = parse_scores(_redelivered(lines, pairs)).groupBy(*keys, "student_id").agg(
        F.min("score").alias("score"), F.max("score").alias("most")
    ).where("score = most").drop("most")
    both = _against_previous(score, pairs, "student_id", "score", F.lit(None).cast("int")).dropna(subset=["before", "after"])
    cells = both.groupBy(*keys, "before", "after").agg(F.count("*").alias("n"))
    place = F.dense_rank().over(Window.partitionBy(*keys).orderBy("before")) - 1
    placed = cells.withColumn("place", place).withColumn("last", F.max("place").over(Window.partitionBy(*keys)))
    digits = placed.select("*", F.explode(F.sequence(F.lit(0), F.length(F.bin("last")) - 1)).alias("digit")).select(
        *keys, "after", "n", "digit", F.expr("shiftright(place, digit + 1)").alias("prefix"),
        F.expr("shiftright(place, digit) & 1").alias("second"),
    )
    node = Window.partitionBy(*keys, "digit", "prefix")
    first = F.when(F.col("second") == 0, F.col("n")).otherwise(0)
    to_here = node.orderBy("after").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = Window.partitionBy(*keys, "digit", "prefix", "after")
    counted = digits.select(
        *keys, "n", "second", F.sum(first).over(to_here).alias("up_to"), F.sum(first).over(here).alias("equal"),
        F.sum(first).over(node).alias("all"),
    ).where("second = 1").groupBy(*keys).agg(
        F.sum(F.expr("n * (up_to - equal)")).alias("n_agree"), F.sum(F.expr("n * (all - up_to)")).alias("n_differ"),
        F.sum(F.expr("n * all")).alias("untied_before"),
    )
    sizes = cells.groupBy(*keys, "after").agg(F.sum("n").alias("n")).groupBy(*keys).agg(
        F.sum("n").alias("n_students"), F.expr("(sum(n) * sum(n) - sum(n * n)) div 2").alias("untied_after")
    )
    every = pairs.select(*keys).join(sizes, keys, "left").join(counted, keys, "left").fillna(0)
    divisor = F.sqrt(F.col("untied_before").cast("double") * F.col("untied_after"))
    return every.select(
        *keys, "n_students", "n_agree", "n_differ",
        F.when(divisor > 0, (F.col("n_agree") - F.col("n_differ")) / divisor).alias("tau"),
    )
