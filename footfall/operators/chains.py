"""Chain contraction and back-substitution for a random walk's linear system.

A node is *low-degree* if connecting its predecessors directly to its successors doesn't increase
the edge count. Each round eliminates an independent set of these nodes, about a third of a chain,
so the number of rounds is logarithmic in the chain length. The elimination is exact.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.sources.scratch import IterationCheckpointer, materialize

# Up to this many edges between low-degree nodes, iterating is cheaper than contracting.
_SHORT_CHAIN_LENGTH = 4
_MAX_ELIMINATION_DEGREE = 16


def solve_contracted(
    edges: DataFrame,
    seeds: DataFrame,
    solve: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``solve(edges, seeds)`` by contracting long chains, solving and back-substituting."""
    edge_ckpt, marked_ckpt, seed_ckpt, value_ckpt = (
        IterationCheckpointer(edges.sparkSession) for _ in range(4)
    )
    edges, rounds = edge_ckpt.materialize(_merged(edges)), []
    for round_no in count():
        if (gains := _select_nodes_to_eliminate(edges, round_no)) is None:
            break
        source_gains, target_gains = (
            gains.toDF(end, f"{end}_gain") for end in ("source", "target")
        )
        marked = lookup(
            lookup(edges, source_gains, ["source"], "left"),
            target_gains,
            ["target"],
            "left",
        )
        marked = marked_ckpt.materialize(marked)
        from_eliminated, to_eliminated = (
            F.col(f"{end}_gain").isNotNull() for end in ("source", "target")
        )
        in_edges = marked.where(to_eliminated & ~from_eliminated).withColumn(
            "weight", F.expr("weight * target_gain")
        )
        out_edges = marked.where(from_eliminated & ~to_eliminated)
        scaled_seeds = lookup(seeds, gains, ["node"]).select(
            "problem", "node", F.expr("value * gain")
        )
        scaled_seeds = materialize(scaled_seeds.toDF(*seeds.columns))
        rounds.append((materialize(in_edges.select(edges.columns)), scaled_seeds))

        shortcut_edges = _propagate_values(
            in_edges.select(edges.columns).toDF(*seeds.columns), out_edges
        )
        remaining_edges = marked.where(~from_eliminated & ~to_eliminated).select(
            edges.columns
        )
        edges = edge_ckpt.materialize(_merged(remaining_edges.union(shortcut_edges)))
        seeds = lookup(seeds, gains, ["node"], "left_anti").union(
            _propagate_values(scaled_seeds, out_edges)
        )
        seeds = seed_ckpt.materialize(_sum_by_node(seeds))

    values = solve(edges, seeds)
    for in_edges, scaled_seeds in reversed(rounds):
        values = value_ckpt.materialize(
            values.union(
                _sum_by_node(scaled_seeds.union(_propagate_values(values, in_edges)))
            )
        )
    return values


def _select_nodes_to_eliminate(edges: DataFrame, round_no: int) -> DataFrame | None:
    """Return non-adjacent low-degree nodes with their self-loop ``gain``, or None when done."""
    is_loop = (F.col("source") == F.col("target")).alias("is_loop")
    endpoints = F.posexplode(F.array("source", "target")).alias("is_target", "node")
    in_degree, out_degree = (
        F.count_if(~F.col("is_loop") & (F.col("is_target") == end)) for end in (1, 0)
    )
    loop_weight = F.zeroifnull(F.max(F.when(F.col("is_loop"), F.col("weight"))))
    is_low_degree = (in_degree + out_degree).between(
        in_degree * out_degree, _MAX_ELIMINATION_DEGREE
    )
    candidates = materialize(
        edges.select("weight", is_loop, endpoints)
        .groupBy("node")
        .agg(
            F.when(is_low_degree, F.try_divide(F.lit(1.0), 1 - loop_weight)).alias(
                "gain"
            )
        )
        .dropna(subset="gain")
    )
    chain_edges = edges.where(~is_loop)
    for end in ("source", "target"):
        chain_edges = lookup(
            chain_edges, candidates.select(F.col("node").alias(end)), [end], "left_semi"
        )
    source_priority, target_priority = (
        F.xxhash64(F.lit(round_no), end) for end in ("source", "target")
    )
    deferred = F.when(source_priority < target_priority, F.col("source")).otherwise(
        F.col("target")
    )
    deferred = materialize(chain_edges.select(deferred.alias("node")))
    if deferred.count() <= _SHORT_CHAIN_LENGTH:
        return None
    return materialize(candidates.join(deferred, "node", "left_anti"))


def _propagate_values(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate ``(problem, node, value)`` rows along outgoing edges, scaled by edge weight."""
    messages = lookup(edges, values.withColumnRenamed("node", "source"), ["source"])
    return messages.select("problem", "target", F.col("weight") * F.col("value")).toDF(
        *values.columns
    )


def _merged(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _sum_by_node(values: DataFrame) -> DataFrame:
    return values.groupBy("problem", "node").agg(F.sum("value").alias("value"))
