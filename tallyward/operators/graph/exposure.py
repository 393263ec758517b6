"""Risk propagation and fund tracing from known launderers through the payment network."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyward.operators.facts import filter_transfers
from tallyward.schemas import LABEL, PAIR_KEY
from tallyward.sources.scratch import ScratchSpace, materialize


def propagate_risk(
    facts: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's exposure with personalised PageRank, seeded at senders of laundering payments.

    In each iteration, an account distributes a ``damping`` fraction of its score along its outgoing payments,
    and any undistributed score teleports evenly to the seeds. An iteration is one join and one aggregation;
    the total propagated score is measured during the write. Per-account tables are never broadcast, since
    that would send all scores through the driver in every iteration.
    """
    with ScratchSpace(facts.sparkSession, "exposure") as scratch:
        pairs = scratch.save(
            facts.groupBy(*PAIR_KEY).agg(
                count("*").alias("weight"), expr(f"bool_or({LABEL} <=> 1) AS flagged")
            )
        )
        accounts, seed_count = scratch.save_measured(
            _assign_node_ids(pairs), count_if("is_seed")
        )
        if not seed_count:
            return materialize(
                accounts.selectExpr("account_id", "is_seed", "0D AS exposure").limit(0),
                "exposure",
            )
        edges = scratch.save(
            _build_transition_edges(pairs, accounts.hint("merge"), damping)
        )
        seeds = scratch.save(accounts.filter("is_seed").select("node"))

        incoming_scores, teleport_score = seeds.withColumn("score", lit(0.0)).limit(
            0
        ), lit(1 / seed_count)
        for _ in range(steps):
            scores = incoming_scores.union(seeds.withColumn("score", teleport_score))
            contributions = edges.join(scores.hint("merge"), "node").selectExpr(
                "target AS node", "score * share AS score"
            )
            incoming_scores = contributions.groupBy("node").agg(
                F.sum("score").alias("score")
            )
            incoming_scores, total_propagated = scratch.save_measured(
                incoming_scores, F.sum("score")
            )
            teleport_score = lit((1.0 - (total_propagated or 0.0)) / seed_count)

        exposure = coalesce("score", lit(0.0)) + when(
            col("is_seed"), teleport_score
        ).otherwise(0.0)
        scored = accounts.join(incoming_scores.hint("merge"), "node", "left")
        return materialize(
            scored.select("account_id", "is_seed", exposure.alias("exposure")),
            "exposure",
        )


def _assign_node_ids(pairs: DataFrame) -> DataFrame:
    """Assign numeric node IDs for faster joins. They are nondeterministic, so materialize them before use."""
    endpoints = pairs.selectExpr(
        "stack(2, customer_id, flagged, IF(customer_id = counterparty_id, 0, weight), counterparty_id, false, 0L)"
        " AS (account_id, is_seed, sent)"
    )
    accounts = endpoints.groupBy("account_id").agg(
        bool_or("is_seed").alias("is_seed"), F.sum("sent").alias("sent")
    )
    return accounts.withColumn("node", monotonically_increasing_id())


def _build_transition_edges(
    pairs: DataFrame, accounts: DataFrame, damping: float
) -> DataFrame:
    """Build ``(node, target, share)`` edges, where each sender's outgoing shares sum to ``damping``."""
    return (
        filter_transfers(pairs)
        .join(accounts.withColumnRenamed("account_id", "customer_id"), "customer_id")
        .join(
            accounts.selectExpr("account_id AS counterparty_id", "node AS target"),
            "counterparty_id",
        )
        .select("node", "target", (expr("weight / sent") * damping).alias("share"))
    )


def trace_funds(facts: DataFrame, max_hops: int = 6) -> DataFrame:
    """Find accounts reachable from laundering payments, with the minimum hop count and earliest arrival time.

    Any payment that can follow a later arrival at an account can also follow an earlier one. Each hop therefore
    keeps only the earliest time per account, and expands only from accounts whose arrival time improved.
    """
    with ScratchSpace(facts.sparkSession, "trace") as scratch:
        payments = scratch.save(
            filter_transfers(facts).select(*PAIR_KEY, "event_time", LABEL)
        )
        tainted_payments, arrivals = payments.filter(col(LABEL) == 1), []
        sent_after_arrival = expr(
            "customer_id = account_id AND event_time > reached_at"
        )
        for hops in range(1, max_hops + 1):
            frontier, frontier_size = scratch.save_counted(
                _find_earlier_arrivals(tainted_payments, arrivals, hops)
            )
            arrivals.append(frontier)
            if not frontier_size:
                break
            tainted_payments = payments.join(frontier, sent_after_arrival, "left_semi")
        trace = (
            reduce(DataFrame.union, arrivals)
            .groupBy("account_id")
            .agg(
                F.min("hops").alias("min_hops"),
                F.min("reached_at").alias("first_reached_at"),
            )
        )
        return materialize(trace, "trace")


def _find_earlier_arrivals(
    tainted_payments: DataFrame, prior_arrivals: Sequence[DataFrame], hops: int
) -> DataFrame:
    """Return accounts that ``tainted_payments`` reach for the first time, or earlier than in any previous hop."""
    arrivals = tainted_payments.selectExpr(
        "counterparty_id AS account_id", "event_time AS reached_at", f"{hops} AS hops"
    )
    earliest_prior_arrival = F.min(when(col("hops") < hops, col("reached_at")))
    return (
        reduce(DataFrame.union, prior_arrivals, arrivals)
        .groupBy("account_id")
        .agg(
            F.min("reached_at").alias("reached_at"),
            earliest_prior_arrival.alias("best_before"),
        )
        .filter("best_before IS NULL OR reached_at < best_before")
        .selectExpr("account_id", "reached_at", f"{hops} AS hops")
    )
