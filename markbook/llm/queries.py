"""The operators applied to a data folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm import (
    decontaminate, embedding_links, language_model, packing, pseudonyms, quality, simhash, spelling, token_counts,
    token_files, toxicity, whitening,
)
from markbook.llm.labels import hash_remainder
from markbook.sources.fs import fresh_dir
from markbook.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, base, "documents")
    return simhash.near_duplicates(docs).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and components among the embeddings of each label at a cosine of 0.98 or more."""
    return embedding_links.near_duplicate_vectors(read_table(spark, base, "embeddings"))


def benchmark_passages_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_passages(docs, read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "passages.n_words",
        F.size("passages.hit_words").cast("long").alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.size("passages.hit_words") > 0).alias("contaminated"),
    )


# Scores from here on count as label 1.
LABEL_THRESHOLD = 0.3


def _held_out(folds: int, fold: int) -> Column:
    """True for documents of one fold, which is kept out of training; false without an id."""
    return F.coalesce(hash_remainder("doc_id", folds) == fold, F.lit(False))


# Labelled documents that a classifier learns from: about so many at most, chosen by a hash of their ids.
LABELLED_ROWS = 200_000


def _fit_labels(spark: SparkSession, base: str, docs: DataFrame, fit, label: str, held: Column):
    """Fit a model to the labelled documents that are not held out.

    The labels are few enough to be sent to every worker, so texts are never shuffled.
    """
    labels = read_table(spark, base, "labels").select("doc_id", F.col(label).alias("label")).dropna().distinct()
    share = min(1.0, LABELLED_ROWS / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64(F.lit("labelled"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    docs = docs.select("doc_id", "text").where(~held)
    return fit(docs.join(F.broadcast(labels.where(chosen)), "doc_id"))


def quality_model(spark: SparkSession, base: str, docs: DataFrame) -> quality.Model:
    """The quality classifier, learned from four fifths of the labels."""
    return _fit_labels(spark, base, docs, quality.fit, "quality", _held_out(5, 0))


def _scored(docs: DataFrame, model, held: Column) -> DataFrame:
    return docs.select(
        "doc_id", held.alias("held_out"), model.probability(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= LABEL_THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read_table(spark, base, "documents")
    return _scored(docs, quality_model(spark, base, docs), _held_out(5, 0))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is toxic, learned from three quarters of the labels."""
    docs, held = read_table(spark, base, "documents"), _held_out(4, 2)
    return _scored(docs, _fit_labels(spark, base, docs, toxicity.fit, "toxic", held), held)


def _tokenizer_file(name: str) -> str:
    """A file in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids to files, and say where each lies, from the files."""
    path = fresh_dir(spark, "token_files")
    token_files.write_token_files(
        read_table(spark, base, "documents"), path, _tokenizer_file("word_bpe_49k.json"), end_id=2
    )
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 tokens; digests stand for the ids."""
    packed = packing.pack_documents(docs, _tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packed.select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset",
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, base, "documents"))


def document_language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under a model trained on nine tenths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held = _held_out(10, 0)
    model = language_model.train(docs.where(~held))
    return docs.withColumn("scores", language_model.scores(model, F.col("text"))).select(
        "doc_id", held.alias("held_out"), "scores.n_tokens", "scores.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "scores.base_score", "scores.score",
    )


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key in the session's ``spark.markbook.pseudonymKey``, or a new one that nobody keeps."""
    return spark.conf.get("spark.markbook.pseudonymKey", secrets.token_hex(32)).encode()


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with pseudonyms in place of personal values, and how many it had."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = pseudonyms.pseudonyms(F.col("text"), pseudonym_key(spark))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 2048 tokens.

    Counts are kept in the folder that ``spark.markbook.tokenCountCache`` names, for
    later calls; without it each run starts from nothing.
    """
    cache = spark.conf.get("spark.markbook.tokenCountCache", None) or fresh_dir(spark, "token_count_cache")
    counts = token_counts.count_tokens(
        read_table(spark, base, "documents"), _tokenizer_file("word_bpe_49k.json"), cache,
        fold=token_counts.spaces_and_case_folded,
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


# Embeddings are whitened as fixed-point numbers: so many units make one, counted from this offset.
UNITS, UNIT_OFFSET = 64, 1_000_000


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding on the 32 main components of all embeddings, with variance one.

    Embeddings that are null or have null or non-finite entries are left out;
    entries of 2**31 or more count as such.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0**31))
    fixed = F.transform("embedding", lambda c: F.floor(UNITS * c.cast("double")) + UNIT_OFFSET)
    rows = read_table(spark, base, "embeddings").where(finite).select("vec_id", fixed.alias("vector"))
    return whitening.whiten(rows)


# One occurrence in so many loses a letter before words are counted, so that the corpus has slips to find.
SLIP_ONE_IN = 199


def spelling_variants_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words of six letters or more that occur five times, each with the form it is a variant of."""
    words = read_table(spark, base, "documents").select(
        F.col("doc_id").alias("id"), F.explode(spelling.words_of_texts(F.col("text"))).alias("run")
    ).where(F.length("run") >= 6)
    chance = F.crc32(F.concat_ws(":", F.col("id").cast("string"), "run").cast("binary"))
    place = F.pmod(chance, F.length("run")).cast("int")
    slip = F.concat(F.substring(F.col("run"), F.lit(1), place), F.substring(F.col("run"), place + 2, F.length("run")))
    words = words.select(F.when(chance % SLIP_ONE_IN == 0, slip).otherwise(F.col("run")).alias("word"))
    counts = words.where(F.length("word") >= 6).groupBy("word").agg(F.count("*").alias("n")).where("n >= 5")
    return spelling.spelling_variants(counts)
