"""Cached token counts against direct calls of the tokenizer libraries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from markbook.llm import token_counts

TEXTS = [
    None, "", " \n", "A  Test\n of counts.", "a test of counts.", "<|endoftext|> x <|ENDOFTEXT|>", "ΑΣ ας", "été 😀 it's 12345",
    "Word, " * 300_000, "x" * 5000, "a  b", "a\x0b b",
]


def _file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("digest", F.lit("extra"))


def test_counts_equal_the_library(spark, scratch):
    path = _file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = _docs(spark, TEXTS)
    got = token_counts.count_tokens(docs.union(docs.limit(2)), path, scratch, fold=token_counts.spaces_and_case_folded)
    expected = [
        (i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)
    ]
    assert sorted(map(tuple, got.collect())) == sorted(expected + expected[:2])


def test_only_unknown_contents_are_encoded(spark, scratch, monkeypatch):
    path = _file("word_bpe_49k.json")
    cached = lambda: spark.read.schema(token_counts.CACHE_SCHEMA).option("recursiveFileLookup", True).parquet(scratch)
    fold = token_counts.spaces_and_case_folded
    first = token_counts.count_tokens(_docs(spark, TEXTS[3:5] * 20), path, scratch, fold=fold).collect()
    assert len(first) == 40 and cached().count() == 1
    again = token_counts.count_tokens(_docs(spark, [*TEXTS[3:5], "new"]), path, scratch, fold=fold)
    assert [r["n_tokens"] for r in sorted(again.collect())] == [5, 5, 1] and cached().count() == 2


def test_sentencepiece_and_no_rows(spark, scratch):
    import sentencepiece

    path = _file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t for t in TEXTS if t is None or len(t) < 10_000]
    got = token_counts.count_tokens(_docs(spark, texts), path, scratch).collect()
    assert [r["n_tokens"] for r in sorted(got)] == [len(model.encode(t or "")) for t in texts]
    assert token_counts.count_tokens(_docs(spark, texts).limit(0), path, scratch).collect() == []
