"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.scratch import Scratch


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connect(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named after its smallest node.

    Alternates two steps until nothing changes: hang each node's larger
    neighbours on its smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of the longest path. Links are only ever
    moved, so no step makes more rows than there are links and nodes.
    """
    links = scratch.keep(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = scratch.keep(large.distinct())
        smallest = links.groupBy("a").agg(F.min("b").alias("to"))
        small = links.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("to").alias("b"))
        links = scratch.keep(small.where("a <> b").distinct())
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
