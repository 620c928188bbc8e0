"""Connected components of a graph given as links, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); component is its smallest node.

    Each round hangs the larger neighbours of a node on its smallest one, then the
    smaller ones likewise, until every component is a star around its smallest node.
    A hub with very many links stays a splittable join, never a collected group.
    Loops and null ends are ignored; no links give no rows.
    """
    stars = staged(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    state = _state(stars)
    while state[0]:
        stars = staged(_small_star(_large_star(stars)), "stars")
        state, before = _state(stars), state
        if state == before:
            break
    centres = stars.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select("node", F.col("low").alias("component")).unionByName(centres)


def _state(stars: DataFrame) -> tuple:
    """Number of links and a checksum that changes when any link moves."""
    mark = F.xxhash64("node", "low").cast("decimal(38,0)")
    return tuple(stars.agg(F.count("*"), F.sum(mark)).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Every neighbour above a node moves to the smallest neighbour of that node."""
    ways = stars.select("node", F.col("low").alias("other")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("node").alias("other"))
    )
    lowest = ways.groupBy("node").agg(F.min("other").alias("found")).select("node", F.least("node", "found").alias("low"))
    return ways.filter("other > node").join(lowest, "node").select(F.col("other").alias("node"), "low")


def _small_star(stars: DataFrame) -> DataFrame:
    """A node and its smaller neighbours all move to the smallest of them."""
    lowest = stars.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = stars.join(lowest, "node").filter("low > lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    return moved.unionByName(lowest.select("node", F.col("lowest").alias("low"))).distinct()
