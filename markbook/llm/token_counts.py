"""Token counts of documents, from a cache of counts by content.

A text is known by the digest of its content, folded where that leaves the number
of tokens as it is, and a tokenizer by the digest of its file and library version.
Texts whose digests the cache has are never encoded again. Of the others each
content is encoded once, however many documents share it, and joins the cache.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib.metadata import version

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.store import stored
from markbook.llm.tokens import piece_starts
from markbook.sources.fs import exists

# Texts are encoded in groups of about so many bytes, and so many pieces at once.
GROUP_BYTES = 1 << 20
GROUP_PIECES = 1 << 18
# Memory for the different pieces whose counts a worker remembers, and what each takes besides its bytes.
KNOWN_BYTES, PIECE_OVERHEAD = 1 << 27, 128

CACHE_SCHEMA = "digest binary, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """Names a tokenizer: a digest of its file and of the library's version."""
    with open(path, "rb") as file:
        content = file.read()
    return hashlib.sha256(f"{_library(path)} {version(_library(path))}\n".encode() + content).hexdigest()


def _library(path: str) -> str:
    return "sentencepiece" if path.endswith(".model") else "tokenizers"


def spaces_and_case_folded(text: Column) -> Column:
    """An ASCII text in lower case with single spaces; other texts as they are.

    For tokenizers that do the same to a text before they split it. Texts with
    ``<|`` stay too, since special tokens are found before that.
    """
    plain = (F.octet_length(text) == F.length(text)) & ~text.contains("<|")
    return F.when(plain, F.regexp_replace(F.lower(text), "[ \t\n\r]+", " ")).otherwise(text)


class PieceCounter:
    """Counts the tokens of texts with a tokenizer of the tokenizers library.

    Texts are cut where that changes no token, and each different piece is encoded
    once while it is remembered. Pieces are compared by their bytes.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task on each core already
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}
        self.size = 0

    def _lengths(self, pieces: list[bytes]) -> list[int]:
        if self.size > KNOWN_BYTES:
            self.known, self.size = {}, 0
        new = list(set(pieces).difference(self.known))
        encoded = self.tokenizer.encode_batch_fast([piece.decode() for piece in new], add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded)))
        self.size += sum(map(len, new)) + PIECE_OVERHEAD * len(new)
        return [self.known[piece] for piece in pieces]

    def __call__(self, texts: list[str]) -> list[int]:
        encoded = [text.encode() for text in texts]
        bounds = np.r_[0, np.cumsum([len(text) for text in encoded])].astype(np.int64)
        data = b"".join(encoded)
        starts = piece_starts(np.frombuffer(data, np.uint8), bounds)
        lengths = np.zeros(len(starts) + 1, np.int64)
        for first in range(0, len(starts), GROUP_PIECES):  # some at a time, as a text can be very long
            cuts = [*starts[first : first + GROUP_PIECES + 1].tolist(), len(data)][: GROUP_PIECES + 1]
            lengths[first + 1 : first + len(cuts)] = self._lengths([data[a:b] for a, b in zip(cuts, cuts[1:])])
        return np.diff(np.cumsum(lengths)[np.searchsorted(starts, bounds)]).tolist()


@lru_cache(maxsize=2)
def text_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, by the library that the file is for."""
    if _library(path) == "sentencepiece":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(model.encode(text, num_threads=1)) for text in texts]
    return PieceCounter(path)


def _encode(path: str):
    """Batches of ``digest, content`` to batches of ``digest, n_tokens``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = text_counter(path)
        for batch in batches:
            counts, group, size = [], [], 0
            for text in batch.column("content"):
                group.append(text.as_py())
                size += len(group[-1])
                if size >= GROUP_BYTES:
                    counts += count(group)
                    group, size = [], 0
            counts += count(group)
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, fold: Callable[[Column], Column] = lambda text: text,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of bytes and tokens of every text, as ``doc_id, n_bytes, n_tokens``.

    ``tokenizer`` is the path of a ``.json`` file of the tokenizers library, which
    has to split texts at white space, or of a ``.model`` file of sentencepiece.
    ``cache`` is a folder that later calls can use again; it holds a table of
    counts for each tokenizer. ``fold`` maps texts with equal counts to one
    content; it must never join texts with different ones.

    Null texts count as empty and have no tokens. Repeated rows are kept. Texts
    that the cache knows take no part in a shuffle if those that it lacks are few.
    Runs may share a cache at the same time: each adds files of its own.
    """
    spark = docs.sparkSession
    table = f"{cache}/{tokenizer_digest(tokenizer)}"
    reader = spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", True)
    content = fold(F.coalesce(F.col(text), F.lit("")))
    texts = docs.select(F.col(doc_id).alias("id"), F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes"),
                        content.alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))
    rows = stored(texts.select("id", "n_bytes", "digest"), "text_digests")
    # of the documents that share a content one is encoded
    missing = rows.groupBy("digest").agg(F.min("id").alias("first"))
    if exists(spark, table):
        missing = missing.join(reader.parquet(table), "digest", "left_anti")
    missing = stored(missing.withColumnRenamed("digest", "missing"), "missing_texts")
    chosen = texts.join(missing, (F.col("digest") == F.col("missing")) & F.col("id").eqNullSafe(F.col("first")))
    found = chosen.select("digest", "content").mapInArrow(_encode(tokenizer), CACHE_SCHEMA)
    found.write.parquet(f"{table}/{uuid.uuid4().hex}")
    # stored with one row a digest, so that a join can split the documents of one very common text
    counts = reader.parquet(table).join(rows.select("digest"), "digest", "left_semi")
    counts = stored(counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")), "token_counts")
    return rows.join(counts, "digest").select(F.col("id").alias(doc_id), "n_bytes", "n_tokens")
