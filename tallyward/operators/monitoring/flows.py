"""Detect laundering patterns in which funds move through an intermediary account.

Joining incoming to outgoing payments would produce a Cartesian product per account, and high-volume
accounts have a large share of both. Both detectors avoid that join.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tallyward.functions.clock import time_bucket, week_start
from tallyward.operators.facts import filter_transfers
from tallyward.schemas import PAIR_KEY
from tallyward.sources.scratch import ScratchSpace, materialize

# min() over this struct picks the latest receipt, breaking ties by largest amount, then by sender.
_RECEIPT_STRUCT = "struct(-unix_micros(event_time) AS minus_time, -amount AS minus_amount, customer_id AS sender)"

# Caps the broadcast of skewed accounts. Any account past the cap has less than 1/100,000 of all events.
_MAX_SPLIT_ACCOUNTS = 100_000

_SIDES = ("source", "target")
_LEG_GROUP_KEY = ("account", "week_start", "side")
_ROUTE_KEY = ("source_id", "target_id", "week_start")


def find_pass_through(
    facts: DataFrame,
    within: timedelta = timedelta(hours=24),
    min_share: float = 0.9,
    busy_from: int = 10_000,
    slot: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return payments that forward ``min_share`` to 100% of the sender's latest receipt, at most ``within`` later.

    Each account's receipts and payments are sorted in a single window. To mitigate skew, accounts with at least
    ``busy_from`` events are partitioned into time buckets of width ``slot``, each seeded with the latest
    receipt from earlier buckets. Neither ``busy_from`` nor ``slot`` affects the result.
    """
    events = filter_transfers(facts).selectExpr(
        "event_time",
        f"stack(2, customer_id, struct(counterparty_id, amount), NULL, counterparty_id, NULL, {_RECEIPT_STRUCT})"
        " AS (account, payment, receipt)",
    )
    events = _with_time_slots(events, busy_from, slot)
    event_window = Window.partitionBy("account", "slot").orderBy(
        unix_micros("event_time")
    )
    return (
        events.unionByName(_carry_forward_receipts(events), allowMissingColumns=True)
        .withColumn(
            "receipt",
            F.min("receipt").over(
                event_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .selectExpr(
            "account AS customer_id",
            "payment.*",
            "event_time",
            "receipt.sender AS source_id",
            "timestamp_micros(-receipt.minus_time) AS received_at",
            "-receipt.minus_amount AS received_amount",
        )
        .filter(col("event_time") <= col("received_at") + within)
        .filter((col("amount") / col("received_amount")).between(min_share, 1.0))
    )


def _with_time_slots(
    events: DataFrame, busy_from: int, bucket_width: timedelta
) -> DataFrame:
    """Add a ``slot`` time bucket to the events of the highest-volume accounts. It is null for all others."""
    event_counts = events.groupBy("account").count().filter(col("count") >= busy_from)
    skewed_accounts = event_counts.orderBy(desc("count"), "account").limit(
        _MAX_SPLIT_ACCOUNTS
    )
    slot = when(col("count").isNotNull(), time_bucket("event_time", bucket_width))
    return (
        events.join(broadcast(skewed_accounts), "account", "left")
        .withColumn("slot", slot)
        .drop("count")
    )


def _carry_forward_receipts(events: DataFrame) -> DataFrame:
    """Return the latest receipt preceding each time bucket, per account."""
    preceding_window = (
        Window.partitionBy("account")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.filter("slot IS NOT NULL")
        .groupBy("slot", "account")
        .agg(F.min("receipt").alias("receipt"))
        .withColumn("receipt", F.min("receipt").over(preceding_window))
        .filter("receipt IS NOT NULL")
        .withColumn("event_time", expr("timestamp_micros(-receipt.minus_time)"))
    )


def find_scatter_gather(
    facts: DataFrame, min_intermediaries: int = 3, hub_paths: int = 100_000
) -> DataFrame:
    """Find weeks in which a source account pays several intermediaries that each later pay the same target.

    Candidates come from prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each source's and target's prefix
    excludes its ``min_intermediaries - 1`` highest-traffic intermediaries; a qualifying pair must still have one in
    both prefixes. An intermediary with more than ``hub_paths`` paths is a hub and is never expanded: its sources
    are joined to its targets only if they share additional hubs. Unexpanded intermediaries are then looked up for
    the candidate pairs. ``hub_paths`` does not affect the result.
    """
    with ScratchSpace(facts.sparkSession, "scatter-gather") as scratch:
        legs = _with_path_counts(_build_weekly_legs(facts), "middle", scratch)
        legs, max_traffic = scratch.save_measured(legs, F.max("traffic"))
        traffic_window = Window.partitionBy(*_LEG_GROUP_KEY).orderBy(
            desc("traffic"), desc("middle")
        )
        suffixes = scratch.save(
            legs.withColumn("rank", row_number().over(traffic_window)).filter(
                col("rank") < min_intermediaries
            )
        )
        prefixes = legs.join(suffixes, [*_LEG_GROUP_KEY, "middle"], "left_anti")
        is_hub = col("traffic") > hub_paths
        paths = _find_paths(prefixes.filter(~is_hub), "middle").withColumn(
            "count", lit(1)
        )
        has_hubs = (max_traffic or 0) > hub_paths
        if has_hubs:
            keyed_legs = _key_by_hub_subsets(
                prefixes.filter(is_hub),
                legs.filter(is_hub),
                min_intermediaries,
                hub_paths,
                scratch,
            )
            paths = paths.union(
                _find_paths(keyed_legs, "hubs").withColumn("count", lit(0))
            )
        candidates = scratch.save(
            paths.groupBy(*_ROUTE_KEY).agg(F.sum("count").alias("count"))
        )

        unexpanded = [
            _join_legs(candidates, suffixes.filter(~is_hub), side) for side in _SIDES
        ]
        if has_hubs:
            unexpanded += _join_smaller_hub_set(
                candidates, legs.filter(is_hub), scratch
            )
        verified_paths = (
            reduce(DataFrame.union, unexpanded)
            .distinct()
            .join(_select_side(legs, "source"), ["source_id", "middle", "week_start"])
            .join(_select_side(legs, "target"), ["target_id", "middle", "week_start"])
            .filter("source_time < target_time")
            .selectExpr(*_ROUTE_KEY, "1 AS count")
        )
        totals = (
            candidates.union(verified_paths)
            .groupBy(*_ROUTE_KEY)
            .agg(F.sum("count").alias("go_betweens"))
        )
        return materialize(
            totals.filter(col("go_betweens") >= min_intermediaries), "scatter-gather"
        )


def _build_weekly_legs(facts: DataFrame) -> DataFrame:
    """Return one row per week for each source paying, and each target paid by, an intermediary (``middle``).

    Only the source's first payment time and the target's last are needed to check their order.
    """
    return (
        filter_transfers(facts)
        .groupBy(*PAIR_KEY, week_start("feature_date").alias("week_start"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .selectExpr(
            "week_start",
            "stack(2, 'source', customer_id, counterparty_id, first, 'target', counterparty_id, customer_id, last)"
            " AS (side, account, middle, time)",
        )
    )


def _with_path_counts(
    legs: DataFrame, join_key: str, scratch: ScratchSpace
) -> DataFrame:
    """Add the possible path count per ``join_key`` and week as ``traffic``, and drop legs that cannot form a path."""
    legs = scratch.save(legs)
    key_stats = legs.groupBy(join_key, "week_start").agg(
        expr("count_if(side = 'source') * count_if(side = 'target') AS traffic"),
        expr("min(IF(side = 'source', time, NULL)) AS opens"),
        expr("max(IF(side = 'target', time, NULL)) AS closes"),
    )
    legs_with_stats = legs.join(
        scratch.save(key_stats.filter("opens < closes")), [join_key, "week_start"]
    )
    return legs_with_stats.filter(
        "IF(side = 'source', time < closes, time > opens)"
    ).drop("opens", "closes")


def _key_by_hub_subsets(
    prefixes: DataFrame,
    hub_legs: DataFrame,
    min_shared: int,
    hub_paths: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Key legs by hashed subsets of their account's hubs, so accounts with ``min_shared`` common hubs share a key.

    Each subset grows by one higher-traffic hub until it has at most ``hub_paths`` paths or ``min_shared`` hubs.
    """
    sort_key = struct("traffic", "middle")
    next_hubs = hub_legs.select(*_LEG_GROUP_KEY, "time", sort_key.alias("busier"))
    skewed_legs = prefixes.select(
        *_LEG_GROUP_KEY,
        "time",
        xxhash64("middle").alias("hubs"),
        sort_key.alias("last_hub"),
    )
    completed = []
    for _ in range(min_shared - 1):
        extended = (
            skewed_legs.drop("time")
            .join(next_hubs, list(_LEG_GROUP_KEY))
            .filter("busier > last_hub")
        )
        extended = extended.selectExpr(
            *_LEG_GROUP_KEY,
            "time",
            "xxhash64(hubs, busier.middle) AS hubs",
            "busier AS last_hub",
        )
        extended = _with_path_counts(extended, "hubs", scratch)
        completed.append(extended.filter(col("traffic") <= hub_paths).drop("traffic"))
        skewed_legs = extended.filter(col("traffic") > hub_paths).drop("traffic")
    return scratch.save(reduce(DataFrame.unionByName, completed, skewed_legs))


def _find_paths(legs: DataFrame, join_key: str) -> DataFrame:
    paths = _select_side(legs, "source", join_key).join(
        _select_side(legs, "target", join_key), [join_key, "week_start"]
    )
    return paths.filter("source_time < target_time AND source_id != target_id").select(
        *_ROUTE_KEY
    )


def _join_legs(candidates: DataFrame, legs: DataFrame, side: str) -> DataFrame:
    return candidates.join(
        _select_side(legs, side), [f"{side}_id", "week_start"]
    ).select(*_ROUTE_KEY, "middle")


def _join_smaller_hub_set(
    candidates: DataFrame, hub_legs: DataFrame, scratch: ScratchSpace
) -> list[DataFrame]:
    """Join each candidate pair to the hubs of whichever account has fewer hubs."""
    hub_counts = scratch.save(hub_legs.groupBy(*_LEG_GROUP_KEY).count())
    for side in _SIDES:
        side_counts = (
            hub_counts.filter(col("side") == side)
            .drop("side")
            .toDF(f"{side}_id", "week_start", f"{side}_hubs")
        )
        candidates = candidates.join(side_counts, [f"{side}_id", "week_start"])
    smaller_side = expr("IF(source_hubs <= target_hubs, 'source', 'target')")
    return [
        _join_legs(candidates.filter(smaller_side == side), hub_legs, side)
        for side in _SIDES
    ]


def _select_side(legs: DataFrame, side: str, join_key: str = "middle") -> DataFrame:
    return legs.filter(col("side") == side).selectExpr(
        f"account AS {side}_id", join_key, "week_start", f"time AS {side}_time"
    )
