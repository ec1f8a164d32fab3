"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a``, ``b``); the root is the
    component's smallest node.

    Alternates the large-star and small-star steps: each node hands its larger, then its
    smaller neighbours to the smallest node it knows. The edge count never grows and the
    number of steps is logarithmic in practice, whatever a component's size or diameter.
    Each step is written to the shared scratch folder. Self-loops and NULL ends are ignored;
    no edges give no rows.
    """
    links = stored(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = _state(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)), "links")
        state, before = _state(links), state
        if state == before:
            break
    pairs = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return pairs.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(links: DataFrame) -> tuple:
    """A count and an order-free digest that change whenever the edge list does."""
    key = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(key), F.sum(key % 1_000_003)).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
