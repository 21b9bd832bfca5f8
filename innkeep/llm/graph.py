"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two BIGINT columns; direction, repeats, loops and rows with a null do not
    matter. Returns (node, component) for every node that has a link to another one.

    Links are re-hung until each component is a star around its smallest node: first every
    node's larger neighbours are hung on its smallest neighbour, then its smaller ones. The
    number of passes grows with the logarithm of the longest chain. Each pass aggregates before
    it joins and is checkpointed, so a lost executor costs one pass at most.
    """
    checkpoint_root(links.sparkSession)
    first, second = (F.col(c) for c in links.columns)
    hung = _checkpointed(
        links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("low"))
        .where(first.isNotNull() & second.isNotNull() & (first != second))
        .distinct()
    )
    before = None
    while (now := _summary(hung)) != before:
        before = now
        hung = _checkpointed(_hang_smaller(_hang_larger(hung)))
    stars = hung.select("node", F.col("low").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _hang_larger(hung: DataFrame) -> DataFrame:
    both = hung.union(hung.select("low", "node"))
    lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
    return (
        both.join(lowest.select("node", F.least("node", "lowest").alias("lowest")), "node")
        .where("low > node")
        .select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    )


def _hang_smaller(hung: DataFrame) -> DataFrame:
    lowest = hung.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = hung.join(lowest, "node").select(
        F.explode(F.array(F.struct("node", "lowest"), F.struct(F.col("low").alias("node"), "lowest"))).alias("x")
    )
    return moved.select("x.node", F.col("x.lowest").alias("low")).where("node != low").distinct()


def _summary(hung: DataFrame) -> tuple:
    """Changes whenever a set of links does: their number and an exact sum over their hashes."""
    total = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    return tuple(hung.agg(F.count("*"), total).first())


def _checkpointed(frame: DataFrame) -> DataFrame:
    return frame.checkpoint()
