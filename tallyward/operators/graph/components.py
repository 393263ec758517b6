"""Connected components and the account networks derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tallyward.schemas import PAIR_KEY
from tallyward.sources.scratch import ScratchSpace, materialize

# Reseeding the hash guarantees progress. Reusing a seed for a few iterations lets a group contracted around
# a low hash absorb all its neighbours, whereas a new seed would merge only half of them.
_STEPS_PER_HASH = 4


def connected_components(edge_list: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(node, component)`` for each node in the two-column ``edge_list``; valid while ``scratch`` is open.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node's parent is the lowest-hashing
    of itself and its neighbours, and nodes with the same parent merge. The graph shrinks by a constant factor
    per hash seed regardless of diameter. A hub's edges are only aggregated, never collected in one place.
    """
    edges = scratch.save(_to_undirected(edge_list.toDF("a", "b")))
    edges_remaining = True
    levels = []
    while edges_remaining:
        incident_edges = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        hashes = {
            endpoint: f"xxhash64({len(levels) // _STEPS_PER_HASH}, {endpoint})"
            for endpoint in "ab"
        }
        min_hash_endpoint = f"IF({hashes['a']} <= {hashes['b']}, a, b)"
        parent = expr(
            f"min_by({min_hash_endpoint}, least({hashes['a']}, {hashes['b']})) AS parent"
        )
        levels.append(scratch.save(incident_edges.groupBy("node").agg(parent)))
        edges, edges_remaining = scratch.save_counted(
            _to_undirected(relabel(edges, levels[-1], "a", "b").filter("a != b"))
        )
    return compose_parent_mappings(levels).withColumnRenamed("parent", "component")


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def relabel(df: DataFrame, parents: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` using a ``(node, parent)`` mapping, leaving unmapped nodes unchanged."""
    column_order = df.columns
    for column in columns:
        mapping = parents.selectExpr(f"node AS {column}", "parent AS _new")
        df = (
            df.join(mapping, column, "left")
            .withColumn(column, coalesce("_new", column))
            .select(*column_order)
        )
    return df


def compose_parent_mappings(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node in the first ``(node, parent)`` level to its root, joining the smallest levels first."""
    roots = levels[-1]
    for level in reversed(levels[:-1]):
        roots = relabel(level, roots, "parent")
    return roots


def assign_group_ids(
    members: DataFrame, prefix: str, scratch: ScratchSpace
) -> DataFrame:
    """Assign each ``(account, group)`` row a group ID (the group's smallest account ID) and the group size."""
    members = scratch.save(members.toDF("account_id", "group"))
    groups = members.groupBy("group").agg(
        F.min("account_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return members.join(scratch.save(groups), "group").drop("group")


def find_networks(facts: DataFrame) -> DataFrame:
    """Assign each account to a network, defined as its connected component in the payment graph."""
    with ScratchSpace(facts.sparkSession, "networks") as scratch:
        components = connected_components(facts.select(*PAIR_KEY), scratch)
        return materialize(assign_group_ids(components, "network", scratch), "networks")
