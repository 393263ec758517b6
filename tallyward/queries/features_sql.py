"""DuckDB SQL for the feature queries. Rolling windows join each feature date to individual payments."""

from tallyward.queries.common_sql import (
    FACTS,
    FEATURES,
    FIRST_BUILD_FACTS,
    FIRST_BUILD_TIME,
    IN_LOOKBACK,
    IS_VALID,
    LOOKBACK_FACTS,
    SCORED_STORE,
    SERVED_COLUMNS,
    STORE,
    facts_sql,
    features_sql,
    store_sql,
    upsert_sql,
    within_days,
)

_KEY = "customer_id, feature_date"
_FIRST_BUILD_FEATURES = features_sql(FIRST_BUILD_FACTS, FIRST_BUILD_TIME)


def _rolling_aggregates_sql(facts_query: str, *measures: tuple[str, int, str]) -> str:
    columns = ", ".join(
        f"{aggregate} FILTER ({within_days(days)}) AS {name}_{days}d"
        for aggregate, days, name in measures
    )
    return f"""
    WITH facts AS ({facts_query})
    SELECT d.*, {columns}
    FROM (SELECT DISTINCT {_KEY} FROM facts) d
    JOIN facts e ON e.customer_id = d.customer_id AND e.feature_date <= d.feature_date GROUP BY ALL
    """


DAILY_ACTIVITY = f"""
SELECT {_KEY}, len(amounts) AS tx_count_1d, list_sum(amounts) AS tx_amount_sum_1d,
       list_avg(amounts) AS tx_amount_avg_1d, list_max(amounts) AS tx_amount_max_1d,
       list_min(amounts) AS tx_amount_min_1d, list_stddev_samp(amounts) AS tx_amount_std_1d,
       list_unique(receivers)::BIGINT AS unique_counterparties_1d,
       list_unique(formats)::BIGINT AS unique_payment_formats_1d,
       list_unique(currencies)::BIGINT AS unique_payment_currencies_1d, exchanges AS cross_currency_tx_count_1d
FROM (SELECT {_KEY}, list(amount) AS amounts, list(counterparty_id) AS receivers, list(payment_format) AS formats,
             list(payment_currency) AS currencies, count(nullif(payment_currency, receiving_currency)) AS exchanges
      FROM ({FACTS}) GROUP BY ALL)
"""

CUSTOMER_FEATURES = FEATURES

CUSTOMER_FEATURES_LOOKBACK_MERGE = upsert_sql(
    _FIRST_BUILD_FEATURES, features_sql(LOOKBACK_FACTS), _KEY
)

CUSTOMER_FEATURES_INCREMENTAL_EXACT = f"""
WITH changed AS (SELECT DISTINCT {_KEY} FROM ({facts_sql(f"ingested_at >= {FIRST_BUILD_TIME}")}))
SELECT * REPLACE (if(
    EXISTS (FROM changed e WHERE e.customer_id = d.customer_id
            AND d.feature_date - e.feature_date BETWEEN 0 AND greatest(89, d.days_since_last_tx)),
    feature_created_at, {FIRST_BUILD_TIME}) AS feature_created_at)
FROM ({FEATURES}) d
"""

LOOKBACK_ERROR_AUDIT = f"""
SELECT f.feature_date, count(*) AS full_rows, count(*) - count(i.customer_id) AS missing_rows,
       count(*) FILTER (f.tx_count_7d <> i.tx_count_7d OR f.tx_count_30d <> i.tx_count_30d
                        OR f.tx_count_90d <> i.tx_count_90d) AS wrong_count_rows,
       count(i.customer_id) FILTER (f.days_since_last_tx IS DISTINCT FROM i.days_since_last_tx) AS wrong_recency_rows
FROM ({FEATURES}) f LEFT JOIN ({CUSTOMER_FEATURES_LOOKBACK_MERGE}) i USING ({_KEY}) GROUP BY ALL
"""

FEATURE_STORE_PUBLISH = STORE

FEATURE_STORE_LOOKBACK_MERGE = upsert_sql(
    store_sql(_FIRST_BUILD_FEATURES),
    f"SELECT * FROM ({STORE}) WHERE {IN_LOOKBACK}",
    _KEY,
)

_COUNT_30D = ("count(*)", 30, "tx_count")
_LEAST_30D = ("min(amount)", 30, "tx_amount_min")

FEATURE_SCHEMA_EVOLUTION = upsert_sql(
    f"SELECT *, '1.0' AS feature_version FROM ({_rolling_aggregates_sql(FIRST_BUILD_FACTS, _COUNT_30D)})",
    f"SELECT *, '1.1' AS feature_version FROM ({_rolling_aggregates_sql(FACTS, _COUNT_30D, _LEAST_30D)}) WHERE {IN_LOOKBACK}",
    _KEY,
)

ROLLING_FEATURES_BY_SPEC = _rolling_aggregates_sql(
    FACTS,
    ("count(*)", 14, "tx_count"),
    ("min(amount)", 14, "amount_min"),
    ("max(amount)", 60, "amount_max"),
    ("sum(amount)", 180, "amount_sum"),
    *(("avg(amount)", days, "amount_mean") for days in (7, 30, 90)),
    ("stddev_samp(amount)", 30, "amount_std"),
)

ROLLING_DISTINCT_EXACT = _rolling_aggregates_sql(
    FACTS,
    *(
        ("count(DISTINCT counterparty_id)", days, "distinct_counterparties")
        for days in (7, 30, 90)
    ),
    ("count(DISTINCT payment_currency)", 30, "distinct_payment_currencies"),
    ("count(DISTINCT payment_format)", 90, "distinct_payment_formats"),
)

_INBOUND_OUTBOUND_COLUMNS = ", ".join(
    f"ifnull({aggregate} FILTER (side = '{direction}' AND {within_days(days)}), 0) AS {direction}_{name}_{days}d"
    for days in (7, 30, 90)
    for name, aggregate in (("count", "count(*)"), ("amount", "sum(amount)"))
    for direction in ("in", "out")
)

NEW_COUNTERPARTY_FEATURES = f"""
WITH facts AS (
    SELECT *, feature_date = min(feature_date) OVER (PARTITION BY customer_id, counterparty_id) AS is_new
    FROM ({FACTS}))
SELECT d.*, count(DISTINCT counterparty_id) FILTER (is_new AND {within_days(1)}) AS new_counterparties_1d,
       count(DISTINCT counterparty_id) FILTER (is_new) AS new_counterparties_30d,
       sum(if(is_new, amount, 0)) / sum(amount) AS new_amount_share_30d
FROM (SELECT DISTINCT {_KEY} FROM facts) d
JOIN facts e ON e.customer_id = d.customer_id AND {within_days(30)} GROUP BY ALL
"""

INBOUND_OUTBOUND_FEATURES = f"""
WITH facts AS ({FACTS}),
sides AS (SELECT customer_id AS account_id, feature_date, amount, 'out' AS side FROM facts
          UNION ALL SELECT counterparty_id, feature_date, amount, 'in' FROM facts)
SELECT d.*, {_INBOUND_OUTBOUND_COLUMNS}, in_amount_30d / nullif(out_amount_30d, 0) AS in_out_ratio_30d
FROM (SELECT DISTINCT account_id, feature_date FROM sides) d JOIN sides e USING (account_id)
GROUP BY d.account_id, d.feature_date
"""

LABELLED_FACTS_POINT_IN_TIME = f"""
SELECT f.customer_id, counterparty_id, amount, event_time, is_laundering,
       s.feature_date AS features_as_of, {SERVED_COLUMNS}
FROM ({FACTS}) f ASOF LEFT JOIN ({STORE}) s ON f.customer_id = s.customer_id AND f.feature_date > s.feature_date
WHERE is_laundering IN (0, 1)
"""

FEATURE_LOOKUP_ASOF = f"""
SELECT DISTINCT ON (request_id) request_id, feature_date AS features_as_of, {SERVED_COLUMNS}, risk_score
FROM scoring_requests r LEFT JOIN ({SCORED_STORE}) s
    ON r.customer_id = s.customer_id AND feature_date < requested_at::DATE
ORDER BY feature_date DESC
"""

# Use request_id as the customer key to compute features per request. Each request includes only the rows
# that were ingested by request time and fall within its rolling windows.
TRAINING_SERVING_SKEW = f"""
WITH known AS (
    SELECT s.* REPLACE (request_id AS account2) FROM scoring_requests JOIN silver_transactions s
        ON account2 = customer_id AND ingested_at <= requested_at AND tx_time < requested_at::DATE
    WHERE {IS_VALID} QUALIFY max(tx_time::DATE) OVER (PARTITION BY request_id) - tx_time::DATE < 90),
served AS (
    WITH silver_transactions AS (FROM known)
    SELECT DISTINCT ON (customer_id) * FROM ({SCORED_STORE}) ORDER BY feature_date DESC)
SELECT request_id, s.feature_date AS served_as_of, s.tx_count_30d AS served_tx_count_30d,
       s.tx_amount_sum_30d AS served_tx_amount_sum_30d, s.risk_score AS served_risk_score,
       r.features_as_of AS rebuilt_as_of, r.tx_count_30d AS rebuilt_tx_count_30d,
       r.tx_amount_sum_30d AS rebuilt_tx_amount_sum_30d, r.risk_score AS rebuilt_risk_score,
       (s.feature_date, s.tx_count_30d, s.risk_score)
           IS DISTINCT FROM (r.features_as_of, r.tx_count_30d, r.risk_score) AS skewed
FROM ({FEATURE_LOOKUP_ASOF}) r LEFT JOIN served s ON s.customer_id = request_id
"""
