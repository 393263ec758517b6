"""Collect supporting evidence for each alert episode's suspicious activity report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exists,
    explode,
    expr,
    floor,
    unix_date,
)

from tallyward.functions.scoring import HIGH_SCORE
from tallyward.schemas import PAYMENT_KEY

REVIEW_DAYS = 90

_CASE_KEY = ("case_customer_id", "start_date", "end_date")


def gather_evidence(
    episodes: DataFrame, facts: DataFrame, days: int = REVIEW_DAYS
) -> DataFrame:
    """Return one row per episode and payment its customer sent or received in the ``days`` up to the episode's end.

    Joining on account and a date bucket of width ``days`` avoids pairing all of an account's episodes and payments.
    """
    cases = episodes.select("customer_id", "start_date", "end_date").toDF(*_CASE_KEY)
    cases = cases.withColumn(
        "stretch",
        explode(
            array(_date_bucket("end_date", days), _date_bucket("end_date", days) - 1)
        ),
    )
    account_payments = facts.select(
        *PAYMENT_KEY,
        "feature_date",
        expr(
            "explode(array_distinct(array(customer_id, counterparty_id))) AS case_customer_id"
        ),
        _date_bucket("feature_date", days).alias("stretch"),
    )
    return (
        account_payments.join(cases, ["case_customer_id", "stretch"])
        .filter(_in_review_window(days))
        .select(*_CASE_KEY, *PAYMENT_KEY)
    )


def summarise_evidence(
    episodes: DataFrame,
    evidence: DataFrame,
    scores: DataFrame,
    days: int = REVIEW_DAYS,
    threshold: float = HIGH_SCORE,
) -> DataFrame:
    """Return each episode's incoming and outgoing totals, top payee and payer, and total and alerted contact counts."""
    is_sent = "customer_id = case_customer_id"
    is_received = "counterparty_id = case_customer_id"
    agg_exprs = {
        "out_count": f"count_if({is_sent})",
        "out_amount": f"sum(IF({is_sent}, amount, 0))",
        "in_count": f"count_if({is_received})",
        "in_amount": f"sum(IF({is_received}, amount, 0))",
    }
    contact = expr(
        f"nullif(IF({is_sent}, counterparty_id, customer_id), case_customer_id) AS contact"
    )
    contacts = evidence.groupBy(*_CASE_KEY, contact).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    # An account has at most one score per day, so the collected lists are bounded by the number of days.
    alerts = scores.filter(col("risk_score") >= threshold).groupBy(
        col("customer_id").alias("contact")
    )
    contacts = contacts.join(
        alerts.agg(collect_list("feature_date").alias("alert_days")), "contact", "left"
    )
    has_alert = exists("alert_days", lambda day: _in_review_window(days, day))

    def top_contact_by(count_col: str) -> Column:
        return expr(
            f"min(IF(contact IS NOT NULL AND {count_col} > 0, struct(-{count_col}, contact), NULL)).contact"
        )

    summaries = contacts.groupBy(
        col("case_customer_id").alias("customer_id"), "start_date"
    ).agg(
        *(F.sum(name).alias(name) for name in agg_exprs),
        top_contact_by("out_count").alias("main_payee"),
        top_contact_by("in_count").alias("main_payer"),
        count("contact").alias("contacts"),
        count_if(has_alert).alias("alerted_contacts"),
    )
    join_keys = ["customer_id", "start_date"]
    return episodes.select(*join_keys, "end_date", "peak_score").join(
        summaries, join_keys
    )


def _date_bucket(date_col: str, days: int) -> Column:
    return floor(unix_date(date_col) / days)


def _in_review_window(days: int, date_col: Column | str = "feature_date") -> Column:
    return datediff("end_date", date_col).between(0, days - 1)
