"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dasymetry.llm.text import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the least neighbour of `a`, itself included."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b): `root` is the least node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then its smaller ones. Chains shrink
    geometrically, and no step gathers the neighbours of a node in one place.
    Each round is stored in the shared folder. NULL nodes and links
    of a node to itself are ignored; without links the result is empty.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "components")
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = _with_least(down)
        links = stored(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "components")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
