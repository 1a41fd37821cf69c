"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import staged


def _to_lowest(pairs: DataFrame) -> DataFrame:
    """(node, lowest): the smallest of each node and its neighbours."""
    return pairs.groupBy("a").agg(F.min("b").alias("lowest")).select("a", F.least("a", "lowest").alias("lowest"))


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: node, component (its smallest node).

    ``links`` has two columns of ids, in any order and direction; a node's link to itself or
    to null is dropped. Each pass hangs every node's larger neighbours, then its smaller
    ones, on the smallest node that it sees, until each component is a star. A node's
    neighbours are only ever reduced to their minimum, so a hub needs no list of them.
    """
    ends = links.toDF("a", "b").where("a <> b")
    edges = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        edges = staged(edges.distinct(), "component-links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.unionAll(edges.select("b", "a"))
        larger = both.join(_to_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct()
        lowest = _to_lowest(larger)
        edges = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b")).where("a <> b").unionAll(lowest)
