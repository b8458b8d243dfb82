"""Near-duplicate embeddings by binary codes with stored correction factors.

Unit vectors are turned by a random rotation and kept as the signs of their
coordinates, with one factor per vector: the inner product of the vector and its
code. The code of one vector and the coordinates of another give an unbiased
estimate of the two vectors' cosine, with a bound on its error. Pairs whose
bound lies below the threshold are dropped on the codes alone; all others are
computed exactly, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.components import connected_components
from markbook.llm.store import stored

# Standard deviations that the error bound of an estimate spans.
CONFIDENCE = 5.0
# Vectors of one block; a task compares two blocks with each other.
BLOCK_ROWS = 2048
# Blocks that a label is cut into before its blocks grow, up to so many numbers each.
# Each vector is sent once for every block of its label, so large blocks save copies.
FEW_BLOCKS = 16
BLOCK_NUMBERS = 1 << 20


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random rotation, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def binary_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign codes of rotated unit vectors, and each one's correction factor."""
    return (
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]),
    )


def estimated_cosines(codes: np.ndarray, factors: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of the cosines of coded vectors with ``others`` (rotated unit
    vectors), and for each coded vector the bound on their error."""
    dim = others.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
    estimates = signs @ others.T.astype(np.float32) / (math.sqrt(dim) * factors[:, None])
    spread = np.sqrt(np.maximum(0, 1 - factors**2)) / factors
    return estimates, CONFIDENCE * spread / math.sqrt(max(1, dim - 1))


def _linked(left: np.ndarray, right: np.ndarray, turn: np.ndarray, threshold: float) -> np.ndarray:
    """Index pairs of unit vectors with a cosine of ``threshold`` or more."""
    codes, factors = binary_codes(left @ turn)
    estimates, bound = estimated_cosines(codes, factors, right @ turn)
    i, j = np.nonzero(estimates >= (threshold - bound - 1e-5)[:, None])
    exact = np.concatenate(
        [np.einsum("nd,nd->n", left[i[k : k + 65536]], right[j[k : k + 65536]]) for k in range(0, len(i), 65536)]
        or [np.array([])]
    )
    return np.stack([i, j])[:, exact >= threshold]


def _spanning(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links (i, j) reach."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _slices(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[k : k + BLOCK_ROWS] for k in range(0, len(rows), BLOCK_ROWS)]


def _compare_block(threshold: float, seed: int):
    """Links within one pair of row blocks: for each vector with links a row with
    their number and a vector that it is connected with."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec", ignore_index=True)
        left, right = group["first_block"].iloc[0], group["second_block"].iloc[0]
        vectors = np.stack(group["embedding"].to_numpy()).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        turn = rotation(vectors.shape[1], seed)
        ids, copies = group["vec"].to_numpy(), group["copies"].to_numpy()
        every = np.arange(len(ids))
        links, root = np.zeros(len(ids)), every
        # slice by slice, so that the pairs of a large group of near copies never meet in memory
        for a in _slices(np.flatnonzero(group["block"] == left)):
            for b in _slices(np.flatnonzero(group["block"] == right)):
                if left == right and a[0] > b[0]:
                    continue
                i, j = _linked(vectors[a], vectors[b], turn, threshold)
                i, j = a[i], b[j]
                if left == right:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                    root = _spanning(len(ids), np.append(i, every), np.append(j, root))
        some = links > 0
        return pd.DataFrame({"vec": ids[some], "links": links[some].astype("int64"), "with": ids[root[some]]})

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id",
                           embedding: str = "embedding", label: str = "label", seed: int = 7) -> DataFrame:
    """Links between vectors of one label whose cosine is ``threshold`` or more.

    Returns for each row ``vec_id``, ``n_links`` (rows linked directly with it),
    ``component_id`` (the smallest id that links reach) and ``kept``, true for the
    row that names its component.

    Equal vectors are merged first. The rest of a label is compared in full, block
    by block, each pair of blocks in a task of its own, so neither a label nor a
    group of near copies is ever gathered; tasks return counts and spanning
    links, never pairs. No link is missed, whatever the size of a label; the work
    grows with the square of its different vectors.

    A vector that is null, empty or zero, holds a null or non-finite component, or
    has no label or id, links with nothing. Vectors of different length are never
    compared. Repeated rows count as vectors of their own and link with each other.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).alias("embedding")
    )
    infinite = F.array(F.lit(math.inf), F.lit(-math.inf), F.lit(math.nan))
    usable = (
        F.col("id").isNotNull() & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.array_contains(infinite, x.cast("double")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = stored(
        rows.where("usable").groupBy("label", "embedding")
        .agg(F.min("id").alias("vec"), F.count("*").alias("copies"))
        .withColumn("dim", F.size("embedding")),
        "vectors",
    )
    group = ["label", "dim"]
    most = F.greatest(F.lit(BLOCK_ROWS), F.lit(BLOCK_NUMBERS) / F.col("dim"))
    blocks = F.greatest(F.least(F.col("count") / BLOCK_ROWS, F.lit(FEW_BLOCKS)), F.col("count") / most)
    sizes = distinct.groupBy(group).count().select(*group, F.ceil(blocks).alias("blocks"))
    placed = distinct.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("vec"), "blocks"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        *group, "vec", "copies", "embedding", "block",
        F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block"),
    )
    found = stored(
        pairs.groupBy(*group, "first_block", "second_block")
        .applyInPandas(_compare_block(threshold, seed), "vec long, links long, with long"),
        "vector_links",
    )
    counts = found.groupBy("vec").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("vec", "with")).withColumnRenamed("node", "vec")
    summary = (
        distinct.join(counts, "vec", "left").join(roots, "vec", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "vec").alias("component_id"))
    )
    linked = rows.where("usable").join(summary, ["label", "embedding"]).select("id", "n_links", "component_id")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).select(
        F.col("id").alias(vec_id), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
