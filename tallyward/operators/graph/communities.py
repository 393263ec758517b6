"""Detect communities of accounts that mostly pay each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit, xxhash64

from tallyward.operators.facts import filter_transfers
from tallyward.operators.graph.components import (
    compose_parent_mappings,
    connected_components,
    assign_group_ids,
    relabel,
)
from tallyward.sources.scratch import ScratchSpace, materialize


def find_communities(facts: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign each linked account to a community by greedy agglomerative modularity optimization.

    In each iteration, every community selects the neighbour with the highest modularity gain and merges into it if
    that neighbour is larger and is not itself moving. Only neighbours merge, so communities are connected. The
    result is deterministic. Iteration stops once the total gain of all proposed merges is below ``min_gain``.
    """
    with ScratchSpace(facts.sparkSession, "communities") as scratch:
        payments = filter_transfers(facts).selectExpr(
            "customer_id AS a", "counterparty_id AS b", "1 AS weight"
        )
        edges, total_weight = scratch.save_measured(
            _contract(payments), expr("coalesce(sum(weight), 1)")
        )
        levels, gain = [], float("inf")
        while gain and gain >= min_gain:
            volumes = scratch.save(_compute_volumes(edges).select("node", "volume"))
            proposals, gain = scratch.save_measured(
                _find_best_merges(edges, volumes, total_weight), F.sum("gain")
            )
            levels.append(scratch.save(_granted(proposals, len(levels))))
            edges = scratch.save(_contract(relabel(edges, levels[-1], "a", "b")))
        levels.append(_revert_low_modularity_splits(edges, total_weight, scratch))
        return materialize(
            assign_group_ids(compose_parent_mappings(levels), "community", scratch),
            "communities",
        )


def _contract(edges: DataFrame) -> DataFrame:
    """Aggregate to one edge per community pair; a self-loop holds a community's internal weight."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")


def _compute_volumes(edges: DataFrame) -> DataFrame:
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("volume"),
            expr("sum(IF(node = neighbour, weight, 0)) AS inner_volume"),
        )
    )


def _find_best_merges(
    edges: DataFrame, volumes: DataFrame, total_weight: int
) -> DataFrame:
    """Return each community's proposed merge target (itself if none) and the resulting modularity gain."""
    gain_sql = f"IF(node = neighbour, 0, weight / {total_weight} - (volume / {total_weight}) * (other_volume / {total_weight}) / 2)"
    best_neighbours = (
        _symmetrize_edges(edges)
        .join(volumes.toDF("neighbour", "other_volume"), "neighbour")
        .join(volumes, "node")
        .groupBy("node", "volume")
        .agg(expr(f"max(struct({gain_sql} AS gain, other_volume, neighbour)) AS best"))
        .select("node", "volume", "best.*")
    )
    should_merge = "gain > 0 AND (other_volume > volume OR other_volume = volume AND neighbour > node)"
    return best_neighbours.selectExpr(
        "node",
        f"IF({should_merge}, neighbour, node) AS parent",
        f"IF({should_merge}, gain, 0) AS gain",
    )


def _granted(proposals: DataFrame, iteration: int) -> DataFrame:
    """Resolve merge proposals into a parent mapping, accepting a merge only if its target is stationary.

    In a chain where each community proposes the next, that rule alone would allow just one merge per iteration.
    To converge faster, half of the blocked communities, selected by hash, stay stationary and accept merges.
    """
    proposals = proposals.withColumn("yields", xxhash64(lit(iteration), "node") < 0)
    roots = proposals.filter("node = parent").selectExpr("parent", "false AS is_host")
    pinned = (
        proposals.filter("yields")
        .join(roots, "parent", "left_anti")
        .selectExpr("node AS parent", "true AS is_host")
    )
    merge_targets = roots.union(pinned)
    can_merge = "NOT is_host OR is_host AND NOT yields"
    return proposals.join(merge_targets, "parent", "left").selectExpr(
        "node", f"IF({can_merge}, parent, node) AS parent"
    )


def _revert_low_modularity_splits(
    edges: DataFrame, total_weight: int, scratch: ScratchSpace
) -> DataFrame:
    """Merge all communities in a connected component if that gives higher modularity than the split."""
    components = scratch.save(connected_components(edges.select("a", "b"), scratch))
    volume_share = f"(volume / {2 * total_weight})"
    split_modularity = (
        f"sum(inner_volume / {2 * total_weight} - {volume_share} * {volume_share})"
    )
    merged_modularity = f"sum({volume_share}) * (1 - sum({volume_share}))"
    by_component = components.join(_compute_volumes(edges), "node").groupBy("component")
    merge_flags = scratch.save(
        by_component.agg(expr(f"{merged_modularity} > {split_modularity} AS whole"))
    )
    return components.join(merge_flags, "component").selectExpr(
        "node", "IF(whole, component, node) AS parent"
    )
