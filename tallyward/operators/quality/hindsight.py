"""Training-serving skew: compare features rebuilt today with those served to scoring jobs at request time.

Late and corrected payments change historical features, so a model can be trained on values it never sees in
production. Instead of rebuilding the features for every load, each customer-day is versioned by load, and a
point-in-time lookup aggregates the versions that were valid at the time of the request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    trunc,
    when,
)

from tallyward.functions.scoring import risk_score
from tallyward.operators.facts import VERSION_ORDER, get_payment_versions
from tallyward.operators.features import (
    LONGEST_WINDOW,
    RATIO_FEATURES,
    ROLLING_FEATURES,
)
from tallyward.schemas import FEATURE_KEY, PAIR_KEY, PAYMENT_KEY
from tallyward.sources.scratch import ScratchSpace, materialize

_RESULT_COLUMNS = ("as_of", "tx_count_30d", "tx_amount_sum_30d", "risk_score")
_LOOKUP_KEY = ("customer_id", "asked_on", "known_at")


def replay_lookups(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Replay each request against the rows loaded by request time (``served_``) and against all rows (``rebuilt_``)."""
    with ScratchSpace(silver.sparkSession, "replay") as scratch:
        versions = scratch.save(_build_daily_versions(silver))
        aligned = scratch.save(_align_to_last_load(requests, versions))
        served_keys = aligned.select(*_LOOKUP_KEY).dropna().distinct()
        rebuilt_keys = served_keys.withColumn(
            "known_at", lit(None).cast("timestamp")
        ).distinct()
        results = scratch.save(
            _lookup_features_as_of(served_keys.union(rebuilt_keys), versions)
        )

        def prefix_results(prefix: str) -> DataFrame:
            return results.withColumnsRenamed(
                {column: f"{prefix}_{column}" for column in _RESULT_COLUMNS}
            )

        rebuilt = prefix_results("rebuilt").filter("known_at IS NULL").drop("known_at")
        joined = aligned.join(prefix_results("served"), list(_LOOKUP_KEY), "left").join(
            rebuilt, list(_LOOKUP_KEY[:2]), "left"
        )
        match_sql = " AND ".join(
            f"served_{name} <=> rebuilt_{name}"
            for name in ("as_of", "tx_count_30d", "risk_score")
        )
        return materialize(
            joined.drop(*_LOOKUP_KEY).withColumn("skewed", ~expr(match_sql)),
            "replayed-lookups",
        )


def _build_daily_versions(silver: DataFrame) -> DataFrame:
    """Build the risk score's daily inputs, with one version per customer-day and load, valid until the next one."""
    top_version = F.max(struct(*VERSION_ORDER)).alias("won")
    deduplicated = (
        get_payment_versions(silver)
        .groupBy(*reversed(PAYMENT_KEY), "ingested_at")
        .agg(top_version)
    )
    cross_currency = expr("int(won.payment_currency != won.receiving_currency)")
    prev_cross_currency = lag(cross_currency).over(
        Window.partitionBy(*reversed(PAYMENT_KEY)).orderBy("ingested_at")
    )
    payments = deduplicated.withColumn(
        "new_amount", when(prev_cross_currency.isNull(), col("amount"))
    )
    payments = payments.withColumn(
        "exchanges", cross_currency - coalesce(prev_cross_currency, lit(0))
    )
    pair_deltas = payments.groupBy(
        *PAIR_KEY, to_date("event_time").alias("feature_date"), "ingested_at"
    ).agg(
        count("new_amount").alias("tx_count"),
        F.sum("new_amount").alias("tx_amount_sum"),
        F.max("new_amount").alias("tx_amount_max"),
        F.sum("exchanges").alias("cross_currency_tx_count"),
    )
    is_first_load = (
        row_number().over(
            Window.partitionBy(*PAIR_KEY, "feature_date").orderBy("ingested_at")
        )
        == 1
    )
    agg_funcs = dict.fromkeys(
        (
            "tx_count",
            "tx_amount_sum",
            "cross_currency_tx_count",
            "unique_counterparties",
        ),
        F.sum,
    )
    agg_funcs["tx_amount_max"] = F.max
    load_deltas = (
        pair_deltas.withColumn("unique_counterparties", is_first_load.cast("int"))
        .groupBy(*FEATURE_KEY, "ingested_at")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )
    load_window = Window.partitionBy(*FEATURE_KEY).orderBy("ingested_at")
    return load_deltas.select(
        *FEATURE_KEY,
        col("ingested_at").alias("valid_from"),
        lead("ingested_at").over(load_window).alias("valid_until"),
        *(
            agg_func(name).over(load_window).alias(name)
            for name, agg_func in agg_funcs.items()
        ),
    ).withColumn("tx_amount_avg", expr("tx_amount_sum / tx_count"))


def _align_to_last_load(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Align each request to its customer's latest preceding load that day, or midnight, so most share a lookup key."""
    dated = requests.select(
        "request_id",
        "customer_id",
        "requested_at",
        to_date("requested_at").alias("asked_on"),
    )
    loads = versions.selectExpr("customer_id AS loaded_for", "valid_from").distinct()
    join_condition = expr(
        "customer_id = loaded_for AND asked_on = to_date(valid_from) AND valid_from <= requested_at"
    )
    known_at = expr("coalesce(max(valid_from), timestamp(asked_on)) AS known_at")
    return (
        dated.join(loads, join_condition, "left")
        .groupBy("request_id", "customer_id", "asked_on")
        .agg(known_at)
    )


def _lookup_features_as_of(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest feature date before each lookup and its features as of ``known_at`` (all loads if null).

    Both tables have at most a few rows per customer, day and load, so the date range bounds the join fan-out.
    """
    customer_days = versions.groupBy(*FEATURE_KEY).agg(
        F.min("valid_from").alias("valid_from")
    )
    is_loaded_sql = "(known_at IS NULL OR valid_from <= known_at)"
    as_of_dates = (
        lookups.join(customer_days, "customer_id")
        .filter(f"feature_date < asked_on AND {is_loaded_sql}")
        .groupBy(*_LOOKUP_KEY)
        .agg(F.max("feature_date").alias("as_of"))
    )
    age_days = datediff("as_of", "feature_date")
    rolling_aggs = [
        agg_func(when(age_days < window_days, col(name))).alias(
            f"{name}_{window_days}d"
        )
        for name, (agg_func, window_sizes) in ROLLING_FEATURES.items()
        if name in versions.columns
        for window_days in window_sizes
    ]
    months = expr(
        f"sequence(trunc(as_of - {LONGEST_WINDOW - 1}, 'month'), as_of, INTERVAL 1 MONTH)"
    )
    return (
        as_of_dates.withColumn("month", explode(months))
        .join(
            versions.withColumn("month", trunc("feature_date", "month")),
            ["customer_id", "month"],
        )
        .filter(age_days.between(0, LONGEST_WINDOW - 1))
        .filter(f"{is_loaded_sql} AND (valid_until IS NULL OR known_at < valid_until)")
        .groupBy(*_LOOKUP_KEY, "as_of")
        .agg(*rolling_aggs)
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in RATIO_FEATURES.items()))
        .withColumn("risk_score", risk_score())
        .select(*_LOOKUP_KEY, *_RESULT_COLUMNS)
    )
