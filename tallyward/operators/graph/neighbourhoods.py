"""Per-account neighbourhood metrics on the monthly payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    greatest,
    least,
    struct,
    trunc,
)

from tallyward.operators.facts import filter_transfers
from tallyward.schemas import PAIR_KEY
from tallyward.sources.scratch import ScratchSpace, materialize


def compute_neighbourhood_metrics(facts: DataFrame) -> DataFrame:
    """Compute degrees, triangle count and local clustering coefficient per account and month."""
    with ScratchSpace(facts.sparkSession, "neighbourhoods") as scratch:
        endpoints = least(*PAIR_KEY).alias("a"), greatest(*PAIR_KEY).alias("b")
        a_pays = expr("customer_id < counterparty_id")
        edges = scratch.save(
            filter_transfers(facts)
            .groupBy(trunc("feature_date", "month").alias("month_start"), *endpoints)
            .agg(bool_or(a_pays).alias("a_pays"), bool_or(~a_pays).alias("b_pays"))
        )
        unpivot_sql = "stack(2, a, a_pays, b_pays, b, b_pays, a_pays) AS (account_id, pays, is_paid)"
        degrees = scratch.save(
            edges.selectExpr("month_start", unpivot_sql)
            .groupBy("account_id", "month_start")
            .agg(
                expr("count_if(pays) AS payees"),
                expr("count_if(is_paid) AS payers"),
                expr("count(*) AS neighbours"),
                expr("count_if(pays AND is_paid) AS mutual_neighbours"),
            )
        )
        triangle_counts = _count_triangles(
            scratch.save(_orient_edges_by_degree(edges, degrees))
        )
        metrics = degrees.join(
            triangle_counts, ["account_id", "month_start"], "left"
        ).fillna({"triangles": 0})
        clustering = expr("try_divide(2 * triangles, neighbours * (neighbours - 1))")
        return materialize(
            metrics.withColumn("clustering", clustering), "neighbourhoods"
        )


def _orient_edges_by_degree(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Orient each edge towards its higher-degree endpoint, so hubs have very few outgoing edges."""
    ranks = degrees.select(
        "account_id", "month_start", struct("neighbours", "account_id")
    )
    for endpoint in "ab":
        edges = edges.join(
            ranks.toDF(endpoint, "month_start", f"{endpoint}_rank"),
            [endpoint, "month_start"],
        )
    return edges.selectExpr(
        "month_start",
        "least(a_rank, b_rank).account_id AS tail",
        "greatest(a_rank, b_rank) AS head",
    )


def _count_triangles(oriented_edges: DataFrame) -> DataFrame:
    """Count triangles per account, finding each once from its lowest-degree node (Suri and Vassilvitskii, 2011)."""
    first, second = (
        oriented_edges.toDF("month_start", "corner", name)
        for name in ("first", "second")
    )
    neighbour_pairs = first.join(second, ["month_start", "corner"]).filter(
        "first < second"
    )
    wedges = neighbour_pairs.selectExpr(
        "month_start", "corner", "first.account_id AS tail", "second.account_id AS head"
    )
    closing_edges = oriented_edges.withColumn("head", col("head.account_id"))
    return (
        wedges.join(closing_edges, ["month_start", "tail", "head"], "left_semi")
        .selectExpr("month_start", "explode(array(corner, tail, head)) AS account_id")
        .groupBy("account_id", "month_start")
        .agg(count("*").alias("triangles"))
    )
