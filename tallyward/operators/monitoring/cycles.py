"""Detect round trips: funds that return to their sender through a rapid chain of payments of similar amounts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, log

from tallyward.functions.clock import time_bucket
from tallyward.operators.facts import filter_transfers
from tallyward.schemas import PAYMENT_KEY
from tallyward.sources.scratch import ScratchSpace, materialize


@dataclass(frozen=True)
class ContinuationRule:
    """A payment continues another if it forwards ``min_share`` to 100% of the amount, at most ``within`` later."""

    within: timedelta = timedelta(hours=24)
    min_share: float = 0.9

    def slot(self, time_col: str, hops: int = 1) -> Column:
        """Return a time bucket sized so that ``hops`` continuations end in the same bucket or the next."""
        return time_bucket(time_col, self.within * hops)

    def band(self, amount_col: str, hops: int = 1) -> Column:
        """Return a log-scale amount band sized so that ``hops`` continuations end in the same band or one below."""
        return floor(log(amount_col) / (1e-6 - hops * math.log(self.min_share)))


def find_round_trips(
    facts: DataFrame,
    rule: ContinuationRule = ContinuationRule(),
    max_length: int = 6,
    hub_pairs: int = 100_000,
) -> DataFrame:
    """Return the payments that start a round trip, with the length and return time of each one's shortest trip.

    Each iteration extends the chains by one payment, joining on account, time bucket and amount band. A chain
    starts only if its sender later receives a similar amount, and is pruned once extending it cannot improve the result.

    A hub is an account with more than ``hub_pairs`` incoming/outgoing payment pairs in one time bucket (two days by
    default). Paths from each hub up to the next hub are precomputed. A chain that reaches a hub looks up the paths
    back to its sender, and is extended only by payments that lead to a hub. ``hub_pairs`` does not affect the result.
    """
    with ScratchSpace(facts.sparkSession, "round-trips") as scratch:
        payments = scratch.save(filter_transfers(facts).select(*PAYMENT_KEY))
        continuable = scratch.save(
            _filter_continuable_payments(
                "counterparty_id", payments, "customer_id", payments, rule, 1
            )
        )
        hubs, hub_count = scratch.save_counted(_hubs(payments, rule, hub_pairs))
        return_paths, next_hops = _init_chains(payments), _init_chains(continuable)
        if hub_count:
            hub_chains, next_hops = _build_hub_chains(
                return_paths, next_hops, hubs, rule, max_length - 1, scratch
            )
            return_paths = reduce(DataFrame.unionByName, hub_chains, return_paths)

        start_payments = _filter_continuable_payments(
            "customer_id",
            continuable,
            "counterparty_id",
            payments,
            rule,
            max_length - 1,
        )
        chains, trips = scratch.save(_init_chains(start_payments)), []
        for length in range(2, max_length + 1):
            cycles = _extend_chains(chains, return_paths, rule).filter(
                f"holder = customer_id AND length <= {max_length:d}"
            )
            trips.append(scratch.save(_select_shortest_trips(cycles)))
            if length == max_length:
                break
            completed = reduce(DataFrame.union, trips).filter(col("length") <= length)
            chains = _extend_chains(
                chains.join(completed, list(PAYMENT_KEY), "left_anti"), next_hops, rule
            )
            chains, chain_count = scratch.save_counted(chains.distinct())
            if not chain_count:
                break
        shortest = _select_shortest_trips(reduce(DataFrame.union, trips))
        return materialize(
            shortest.toDF(*PAYMENT_KEY, "trip_length", "returned_at"), "round-trips"
        )


def _init_chains(payments: DataFrame) -> DataFrame:
    """Start one chain per payment. ``holder``, ``held`` and ``since`` are its last hop's receiver, amount and time."""
    return payments.selectExpr(
        "*",
        "counterparty_id AS holder",
        "amount AS held",
        "event_time AS since",
        "1 AS length",
    )


def _select_shortest_trips(trips: DataFrame) -> DataFrame:
    return (
        trips.groupBy(*PAYMENT_KEY)
        .agg(expr("min(struct(length, since)) AS trip"))
        .select(*PAYMENT_KEY, "trip.*")
    )


def _hubs(payments: DataFrame, rule: ContinuationRule, hub_pairs: int) -> DataFrame:
    account_events = payments.selectExpr(
        "event_time",
        "stack(2, customer_id, true, counterparty_id, false) AS (hub, sent)",
    )
    pair_counts = account_events.groupBy("hub", rule.slot("event_time", 2)).agg(
        expr("count_if(sent) * count_if(NOT sent) AS pairs")
    )
    return pair_counts.filter(col("pairs") > hub_pairs).select("hub").distinct()


def _build_hub_chains(
    payments: DataFrame,
    continuable: DataFrame,
    hubs: DataFrame,
    rule: ContinuationRule,
    max_length: int,
    scratch: ScratchSpace,
) -> tuple[list[DataFrame], DataFrame]:
    """Return the multi-hop chains from hubs through non-hub accounts, and the payments left for the main search."""
    starts_at_hub = expr("customer_id = hub")
    ends_at_hub = expr("holder = hub")
    non_hub_payments = scratch.save(payments.join(hubs, starts_at_hub, "left_anti"))
    chains = continuable.join(hubs, starts_at_hub, "left_semi")
    hub_chains = []
    chain_count = True
    while chain_count and len(hub_chains) + 1 < max_length:
        chains, chain_count = scratch.save_counted(
            _extend_chains(chains, non_hub_payments, rule).distinct()
        )
        hub_chains.append(chains)
    all_hub_chains = reduce(
        DataFrame.unionByName,
        hub_chains,
        payments.join(hubs, starts_at_hub, "left_semi"),
    )
    hub_to_hub_starts = (
        all_hub_chains.join(hubs, ends_at_hub, "left_semi")
        .select(*PAYMENT_KEY)
        .distinct()
    )
    return hub_chains, scratch.save(
        continuable.join(hubs, starts_at_hub, "left_anti").unionByName(
            _init_chains(hub_to_hub_starts)
        )
    )


def _extend_chains(
    chains: DataFrame, extensions: DataFrame, rule: ContinuationRule
) -> DataFrame:
    """Extend each chain with every chain in ``extensions`` whose first payment continues it."""
    slots = array(rule.slot("since"), rule.slot("since") + 1)
    bands = array(rule.band("held"), rule.band("held") - 1)
    keyed_chains = chains.withColumn("slot", explode(slots)).withColumn(
        "band", explode(bands)
    )
    keyed_extensions = extensions.select(
        col("customer_id").alias("holder"),
        rule.slot("event_time").alias("slot"),
        rule.band("amount").alias("band"),
        *(
            col(name).alias(f"next_{name}")
            for name in ("event_time", "amount", "holder", "held", "since", "length")
        ),
    )
    return (
        keyed_chains.join(keyed_extensions, ["holder", "slot", "band"])
        .filter(
            (col("next_event_time") > col("since"))
            & (col("next_event_time") <= col("since") + rule.within)
        )
        .filter(expr("next_amount / held").between(rule.min_share, 1.0))
        .selectExpr(
            *PAYMENT_KEY,
            *(f"next_{name} AS {name}" for name in ("holder", "held", "since")),
            "length + next_length AS length",
        )
    )


def _filter_continuable_payments(
    account_col: str,
    payments: DataFrame,
    later_account_col: str,
    later_payments: DataFrame,
    rule: ContinuationRule,
    hops: int,
) -> DataFrame:
    """Keep the ``payments`` whose ``account_col`` may match a later payment's ``later_account_col`` within ``hops``.

    Later payments are aggregated to one bitmask of amount bands per account and time bucket. Bands can
    collide in the 64-bit mask, so the filter allows some false positives but no false negatives.
    """

    def with_buckets(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"slot": rule.slot("event_time", hops), "band": rule.band("amount", hops)}
        )

    def bitmask_sql(band: str) -> str:
        return f"shiftleft(1L, CAST(pmod({band}, 64) AS int))"

    band_masks = (
        with_buckets(later_payments)
        .groupBy(col(later_account_col).alias("later_account"), "slot")
        .agg(
            expr(f"bit_or({bitmask_sql('band')}) AS bands"),
            F.max("event_time").alias("latest"),
        )
        .selectExpr(
            "later_account",
            "bands",
            "latest",
            "explode(array(slot, slot - 1)) AS earlier_slot",
        )
    )
    join_condition = expr(
        f"{account_col} = later_account AND slot = earlier_slot AND latest > event_time"
        f" AND (bands & ({bitmask_sql('band')} | {bitmask_sql('band - 1')})) != 0"
    )
    return (
        with_buckets(payments)
        .join(band_masks, join_condition, "left_semi")
        .select(*PAYMENT_KEY)
    )
