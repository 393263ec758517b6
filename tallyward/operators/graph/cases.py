"""Group individual suspicious payments into laundering cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, explode, expr, to_date

from tallyward.functions.windows import entity_day_window, days_since_previous
from tallyward.operators.facts import filter_transfers
from tallyward.operators.graph.components import connected_components
from tallyward.operators.monitoring.flows import find_pass_through
from tallyward.schemas import LABEL, PAIR_KEY, PAYMENT_KEY
from tallyward.sources.scratch import ScratchSpace, materialize

# Classify an account's role by its in-degree (payers) and out-degree (payees) within the case.
_ROLE_SQL = """
    CASE WHEN payers = 0 THEN 'source'
         WHEN payees = 0 THEN 'sink'
         WHEN payers > 1 AND payees > 1 THEN 'hub'
         WHEN payers > 1 THEN 'collector'
         WHEN payees > 1 THEN 'distributor'
         ELSE 'relay' END
"""

# Classify a case's shape by its sources, sinks, fan-out nodes (forks) and fan-in nodes (joins).
_SHAPE_SQL = """
    CASE WHEN links = 1 THEN 'direct'
         WHEN forks = 0 AND joins = 0 THEN IF(sources = 0, 'ring', 'chain')
         WHEN joins = 0 AND sources = 1 THEN 'fan_out'
         WHEN forks = 0 AND sinks = 1 THEN 'fan_in'
         WHEN forks = 1 AND joins = 1 AND hubs = 1 AND links < case_accounts THEN 'gather_scatter'
         WHEN sources = 1 AND sinks = 1 AND relays = case_accounts - 2 THEN 'scatter_gather'
         ELSE 'mixed' END
"""


def find_suspicious_payments(facts: DataFrame) -> DataFrame:
    """The transfers labelled as laundering, and those that feed or carry on one of them as a pass-through.

    The latter close the gaps that a missing or mistaken label leaves in a chain.
    """
    labelled = filter_transfers(facts).filter(col(LABEL) == 1).select(*PAYMENT_KEY)
    outgoing = f"struct({', '.join(PAYMENT_KEY)})"
    incoming = (
        "struct(source_id AS customer_id, customer_id AS counterparty_id,"
        " received_amount AS amount, received_at AS event_time)"
    )
    legs = find_pass_through(facts).selectExpr(
        f"stack(2, {outgoing}, {incoming}, {incoming}, {outgoing}) AS (leg, other)"
    )
    linked_legs = (
        legs.select("leg.*", "other")
        .join(labelled, list(PAYMENT_KEY), "left_semi")
        .select("other.*")
    )
    return labelled.union(linked_legs).distinct()


def assemble_cases(payments: DataFrame, max_gap_days: int = 2) -> DataFrame:
    """Return one row per case and account, with the account's role and the case's shape.

    Two payments belong to the same case if they share an account session. A session ends after
    ``max_gap_days`` without a suspicious payment, so an account reused months later joins a second case
    instead of merging the two. Sessions are the graph's nodes and payments its edges, which avoids a
    self-join of each account's payments.
    """
    with ScratchSpace(payments.sparkSession, "cases") as scratch:
        transfers = scratch.save(
            filter_transfers(payments).select(
                *PAYMENT_KEY, to_date("event_time").alias("day")
            )
        )
        sessions = scratch.save(_sessionize_account_days(transfers, max_gap_days))
        edges = scratch.save(
            transfers.join(
                sessions.toDF("customer_id", "day", "node"), ["customer_id", "day"]
            ).join(
                sessions.toDF("counterparty_id", "day", "other_node"),
                ["counterparty_id", "day"],
            )
        )
        components = connected_components(edges.select("node", "other_node"), scratch)
        roles = scratch.save(_assign_account_roles(edges.join(components, "node")))
        return materialize(
            scratch.save(_classify_case_shapes(roles))
            .join(roles, "component")
            .drop("component"),
            "cases",
        )


def _sessionize_account_days(payments: DataFrame, max_gap_days: int) -> DataFrame:
    """Assign each account day a session ID built from the session's start date and the account ID."""
    account_days = payments.select(
        explode(array(*PAIR_KEY)).alias("account"), "day"
    ).distinct()
    continues_session = days_since_previous("account", "day") <= max_gap_days
    running_window = entity_day_window("account", "day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    session_start = F.max(expr("IF(continues, NULL, day)")).over(running_window)
    session_id = concat_ws("/", session_start, "account").alias("spell")
    return account_days.withColumn("continues", continues_session).select(
        "account", "day", session_id
    )


def _assign_account_roles(payments: DataFrame) -> DataFrame:
    """Aggregate each account's incoming and outgoing payments within a case and assign its role."""
    edges = payments.groupBy("component", *PAIR_KEY).agg(
        count("*").alias("payments"),
        F.sum("amount").alias("amount"),
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
    )
    return (
        edges.selectExpr(
            "*",
            "stack(2, customer_id, true, counterparty_id, false) AS (account_id, sent)",
        )
        .groupBy("component", "account_id")
        .agg(
            expr("count_if(NOT sent) AS payers"),
            expr("count_if(sent) AS payees"),
            expr("sum(IF(sent, 0, payments)) AS payments_in"),
            expr("sum(IF(sent, payments, 0)) AS payments_out"),
            expr("sum(IF(sent, 0, amount)) AS amount_in"),
            expr("sum(IF(sent, amount, 0)) AS amount_out"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .withColumn("role", expr(_ROLE_SQL))
    )


def _classify_case_shapes(roles: DataFrame) -> DataFrame:
    """Summarize and classify each case. Its ID is its start date plus the smallest account ID active that day."""
    cases = roles.groupBy("component").agg(
        expr("min(concat_ws('/', to_date(first_at), account_id)) AS case_id"),
        expr("count(*) AS case_accounts"),
        expr("sum(payments_out) AS case_payments"),
        expr("sum(amount_out) AS case_amount"),
        expr("min(first_at) AS case_started_at"),
        expr("max(last_at) AS case_ended_at"),
        expr("sum(payees) AS links"),
        expr("count_if(payees > 1) AS forks"),
        expr("count_if(payers > 1) AS joins"),
        *(
            expr(f"count_if(role = '{role}') AS {role}s")
            for role in ("source", "sink", "hub", "relay")
        ),
    )
    summary_cols = [
        "case_accounts",
        "case_payments",
        "case_amount",
        "case_started_at",
        "case_ended_at",
    ]
    return cases.selectExpr(
        "component", "case_id", f"{_SHAPE_SQL} AS shape", *summary_cols
    )
