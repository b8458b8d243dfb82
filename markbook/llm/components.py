"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.store import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    ways = _both_ways(links)
    least = ways.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (
        down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(least.select("a", F.col("m").alias("b")))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one orderable type, the ends of each link.
    Returns ``node`` and ``root``, the smallest node that can be reached; nodes
    without links to others have no row, and links with a null end are ignored.

    Large-star and small-star steps alternate until nothing changes, which takes
    a number of steps logarithmic in the component size. Each step is a partial
    aggregate and a join, so a node with very many links needs no task of its
    own, and each step's links are stored in the shared folder.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    links, before = stored(links.distinct(), "links"), None
    while True:
        # equal link sets have equal counts and sums of row hashes
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        links = stored(_small_star(_large_star(links).distinct()).distinct(), "links")
