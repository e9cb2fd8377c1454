"""Connected components of a large graph by alternating large-star and small-star steps.

Each step moves every node's links to the smallest neighbour. The number of steps grows with the
logarithm of the graph's longest path, and no node's links are ever gathered in one task: the
smallest neighbour is a partial aggregate, and the join that follows can be split by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.session import cut_lineage


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest neighbour of u, or u itself if smaller."""
    smallest = links.groupBy(F.col("u").alias("_u")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return links.join(smallest, F.col("u") == F.col("_u")).drop("_u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links point from the larger node to the smaller, as large-star leaves them.

    The link to the smallest neighbour stays; the other neighbours are linked with that one.
    """
    moved = F.when(F.col("v") > F.col("m"), F.col("v")).otherwise(F.col("u"))
    return _with_smallest(links).select(moved.alias("u"), F.col("m").alias("v")).distinct()


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    Null ends and links from a node to itself are ignored; repeated links count once.
    """
    links = (
        links.filter(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
        .distinct()
    )
    seen = None
    while True:
        links = cut_lineage(_small_star(_large_star(links)), tasks_per_core=2)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
