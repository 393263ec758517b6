"""Shared DuckDB SQL for the layers that the other reference queries build on."""

WHITE_SPACE_CLASS = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
FIRST_BUILD_TIME = "TIMESTAMP '2024-09-24'"
RUN_TIME = "TIMESTAMP '2024-10-02'"

IS_VALID = """account2 IS NOT NULL AND account4 IS NOT NULL AND tx_time IS NOT NULL
    AND isfinite(amount_received) AND amount_received > 0"""

SERVED_COLUMNS = """days_since_last_tx, tx_count_7d, tx_count_30d, tx_count_90d,
    tx_amount_sum_7d, tx_amount_avg_7d, tx_amount_max_7d, tx_amount_sum_30d, tx_amount_avg_30d,
    tx_amount_sum_90d, tx_amount_avg_90d,
    unique_counterparties_7d, unique_counterparties_30d, unique_counterparties_90d,
    cross_currency_tx_count_30d, cross_currency_tx_count_90d,
    unique_payment_currencies_30d, unique_payment_formats_90d,
    cross_currency_ratio_30d, cross_currency_ratio_90d, counterparty_concentration_30d,
    amount_max_to_avg_ratio_7d, velocity_spike_ratio_7d"""


def clean_category_sql(column: str) -> str:
    """Return SQL that trims a format or currency column, mapping null or blank values to 'UNKNOWN'."""
    stripped = f"regexp_replace({column}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"
    return f"CASE WHEN {stripped} <> '' THEN {stripped} ELSE 'UNKNOWN' END"


def round_half_up_sql(value: str, digits: int) -> str:
    """Return SQL that rounds ``value`` half up, with a tolerance for floating-point error."""
    return f"floor((({value}) + 1e-9) * 1e{digits} + 0.5) / 1e{digits}"


def parse_ledger_time_sql(text: str) -> str:
    """Return SQL that parses a ledger-format timestamp, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}/\d\d/\d\d \d\d:\d\d')
        THEN try_strptime({text}, '%Y/%m/%d %H:%M') END"""


def parse_any_time_sql(text: str) -> str:
    """Return SQL that parses a ledger-format or ISO timestamp, yielding null if it is invalid."""
    return rf"""coalesce({parse_ledger_time_sql(text)},
        CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?')
        THEN try_cast({text} AS TIMESTAMP) END)"""


def within_days(days: int, earlier_alias: str = "e", later_alias: str = "d") -> str:
    """Return a SQL predicate that checks if the earlier row is in the window ending on the later row's date."""
    return f"{later_alias}.feature_date - {earlier_alias}.feature_date BETWEEN 0 AND {days - 1}"


PAYMENT_VERSIONS = f"""
SELECT account2 AS customer_id, account4 AS counterparty_id, amount_received AS amount,
       tx_time AS event_time, tx_time::DATE AS feature_date, is_laundering,
       {clean_category_sql("payment_format")} AS payment_format,
       {clean_category_sql("payment_currency")} AS payment_currency,
       {clean_category_sql("receiving_currency")} AS receiving_currency, ingested_at
FROM silver_transactions WHERE {IS_VALID}
"""


def facts_sql(condition: str) -> str:
    """Return SQL that selects the latest version of each payment among those matching ``condition``."""
    return f"""
    SELECT DISTINCT ON (customer_id, counterparty_id, amount, event_time) *
    FROM ({PAYMENT_VERSIONS}) WHERE {condition}
    ORDER BY ingested_at DESC, is_laundering DESC NULLS LAST,
             payment_format DESC, payment_currency DESC, receiving_currency DESC
    """


def features_sql(facts: str, run_time: str = RUN_TIME) -> str:
    """Return SQL for customer features, using a self-join to stay independent of the window logic under test."""

    def build_rolling_aggregate(days: int, aggregate: str, name: str) -> str:
        sql_type = "DOUBLE" if "amount" in name else "BIGINT"
        return (
            f"({aggregate} FILTER ({within_days(days)}))::{sql_type} AS {name}_{days}d"
        )

    aggregates = [
        *(
            build_rolling_aggregate(days, "sum(e.n)", "tx_count")
            for days in (7, 30, 90)
        ),
        *(
            build_rolling_aggregate(
                days, f"{func}(e.{func}_amount)", f"tx_amount_{func}"
            )
            for days in (7, 30, 90)
            for func in ("sum", "avg", "max")
        ),
        *(
            build_rolling_aggregate(days, "sum(e.receivers)", "unique_counterparties")
            for days in (1, 7, 30, 90)
        ),
        *(
            build_rolling_aggregate(days, "sum(e.exchanges)", "cross_currency_tx_count")
            for days in (7, 30, 90)
        ),
        *(
            build_rolling_aggregate(
                days, "sum(e.currencies)", "unique_payment_currencies"
            )
            for days in (30, 90)
        ),
        build_rolling_aggregate(90, "sum(e.formats)", "unique_payment_formats"),
    ]
    return f"""
    WITH days AS (
        SELECT customer_id, feature_date, count(*) AS n, sum(amount) AS sum_amount, avg(amount) AS avg_amount,
               max(amount) AS max_amount, list_unique(list(counterparty_id)) AS receivers,
               sum((payment_currency <> receiving_currency)::INT) AS exchanges,
               list_unique(list(payment_currency)) AS currencies, list_unique(list(payment_format)) AS formats
        FROM ({facts}) GROUP BY ALL)
    SELECT d.customer_id, d.feature_date, d.n AS tx_count_1d,
           min(nullif(d.feature_date - e.feature_date, 0)) AS days_since_last_tx,
           {", ".join(aggregates)},
           cross_currency_tx_count_30d / tx_count_30d AS cross_currency_ratio_30d,
           cross_currency_tx_count_90d / tx_count_90d AS cross_currency_ratio_90d,
           unique_counterparties_30d / tx_count_30d AS counterparty_concentration_30d,
           tx_amount_max_7d / tx_amount_avg_7d AS amount_max_to_avg_ratio_7d,
           tx_count_7d / (tx_count_30d / 30) AS velocity_spike_ratio_7d,
           '1.0' AS feature_version, 'mart_customer_features_gold' AS source_model,
           {run_time} AS feature_created_at
    FROM days d JOIN days e ON e.customer_id = d.customer_id AND e.feature_date <= d.feature_date
    GROUP BY d.customer_id, d.feature_date, d.n
    """


def store_sql(features: str) -> str:
    """Return SQL that selects serving rows from a feature query."""
    return f"""
    SELECT customer_id, feature_date, {SERVED_COLUMNS}, feature_version, source_model, feature_created_at
    FROM (SELECT * REPLACE (ifnull(days_since_last_tx, -1) AS days_since_last_tx) FROM ({features}))
    """


def upsert_sql(target: str, batch: str, key: str) -> str:
    """Return SQL that selects the result of upserting ``batch`` into ``target`` on ``key``."""
    return f"""
    WITH batch AS ({batch})
    SELECT * FROM ({target}) ANTI JOIN batch USING ({key}) UNION ALL BY NAME SELECT * FROM batch
    """


FACTS = facts_sql("true")
TRANSFERS = facts_sql("customer_id <> counterparty_id")
FIRST_BUILD_FACTS = facts_sql(f"ingested_at < {FIRST_BUILD_TIME}")
IN_LOOKBACK = f"(feature_date >= (SELECT max(feature_date) - 90 FROM ({FIRST_BUILD_FACTS}))) IS NOT FALSE"
LOOKBACK_FACTS = f"SELECT * FROM ({FACTS}) WHERE {IN_LOOKBACK}"
FEATURES = features_sql(FACTS)
STORE = store_sql(FEATURES)

_RISK_SCORE_EXPR = """30 * least(velocity_spike_ratio_7d / 10, 1) + 25 * least(cross_currency_ratio_30d, 1)
    + 20 * least(amount_max_to_avg_ratio_7d / 8, 1) + 15 * (1 - least(counterparty_concentration_30d, 1))
    + 10 * least(90 * tx_count_7d / tx_count_90d, 1)"""

SCORED_STORE = f"""
SELECT *, {round_half_up_sql(_RISK_SCORE_EXPR, 1)} AS risk_score,
       ['Monitor', 'Elevated', 'High', 'Critical']
           [1 + (risk_score >= 55)::INT + (risk_score >= 70)::INT + (risk_score >= 85)::INT] AS alert_level,
       coalesce(
           if(velocity_spike_ratio_7d >= 5 - 1e-9 AND cross_currency_ratio_30d >= 0.25 - 1e-9,
              'Velocity spike and cross-currency activity', NULL),
           if(amount_max_to_avg_ratio_7d >= 4 - 1e-9, 'Large transaction versus baseline', NULL),
           if(counterparty_concentration_30d <= 0.15 + 1e-9, 'Concentrated counterparty behaviour', NULL),
           'Monitoring threshold exceeded') AS primary_signal
FROM ({STORE})
"""
