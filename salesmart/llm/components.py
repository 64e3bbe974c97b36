"""Connected components of an edge table, computed by joins only.

Each round replaces every edge by edges to the smallest neighbour known so
far, first from each node's larger neighbours and then from its smaller ones.
The table shrinks to stars whose centre is the smallest node of a component,
in a number of rounds that grows with the logarithm of a component's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("centre"))
    joined = both.where("other > node").join(least, "node")
    return joined.select(F.col("other").alias("high"), F.col("centre").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("centre"))
    joined = edges.join(least, "high")
    moved = joined.where("low != centre").select(F.col("low").alias("high"), F.col("centre").alias("low"))
    return moved.union(least.select("high", F.col("centre").alias("low"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not itself the smallest of its component.

    ``edges`` has two columns of one ordered type; direction, repeats, loops
    and NULLs do not matter.  Without links the result is empty.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links, before = stored(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        links, before = stored(_small_star(_large_star(links))), state
