"""Graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Each iteration is materialized to keep query plans short and to allow a retry after executor
loss. Partial aggregation handles the skew from high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.sources.scratch import materialize

_LEVELS_PER_MERGE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``. Minimum nodes get no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which roughly halve the length of a chain in each iteration.
    """
    pairs = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    pairs = materialize(pairs.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(pairs):
        pairs = materialize(_small_star(_large_star(pairs)))
    return pairs.toDF("node", "component")


def _min_neighbour(pairs: DataFrame, key_alias: str) -> DataFrame:
    return pairs.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup(pairs, _min_neighbour(pairs, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(pairs, _min_neighbour(pairs, "high"), ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = pairs.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("open")
    )
    return nodes.where("open").isEmpty()


def breadth_first_search(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``roots``, its ``depth`` and minimum parent (``via``)."""
    null_parent = F.lit(None).cast(edges.schema["source"].dataType)
    frontier = materialize(
        roots.select("node", F.lit(0).alias("depth"), null_parent.alias("via"))
    )
    visited, depth = frontier, 0
    while not frontier.isEmpty():
        depth += 1
        frontier = materialize(
            lookup(edges, frontier.select(F.col("node").alias("source")), ["source"])
            .groupBy(F.col("target").alias("node"))
            .agg(F.lit(depth).alias("depth"), F.min("source").alias("via"))
            .join(visited, "node", "left_anti")
        )
        visited = visited.union(frontier)
        if depth % _LEVELS_PER_MERGE == 0:
            visited = materialize(visited)
    return visited
