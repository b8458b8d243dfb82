"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm import decontaminate, pseudonyms, queries, simhash
from markbook.llm.store import stored
from markbook.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(spark, sf_dir, docs)
    return docs.where(model.probability(F.col("text")) >= queries.LABEL_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    # stored, since the numbers depend on how a job splits its input, and several jobs use them
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = simhash.near_duplicates(rows, doc_id="_row")
    return rows.join(groups.where("_row <> component_id"), "_row", "left_anti").drop("_row")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("passages.hit_words") == 0).drop("passages")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal values."""
    text = pseudonyms.pseudonyms(F.col("text"), queries.pseudonym_key(spark))["text"]
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmarks),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; each result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
