"""DuckDB reference SQL for the fact and pair queries."""

from tallyward.queries.common_sql import (
    FACTS,
    FIRST_BUILD_FACTS,
    IS_VALID,
    LOOKBACK_FACTS,
    PAYMENT_VERSIONS,
    SERVED_COLUMNS,
    facts_sql,
    features_sql,
    store_sql,
    clean_category_sql,
    upsert_sql,
)

# Spark formats doubles in scientific notation when they are < 1e-3 or >= 1e7.
_DIGITS = "trim(replace(split_part(amount::VARCHAR, 'e', 1), '.', ''), '0')"
_AMOUNT_TEXT = f"""if(amount >= 1e-3 AND amount < 1e7, amount::VARCHAR,
    {_DIGITS}[1] || '.' || ifnull(nullif({_DIGITS}[2:], ''), '0')
    || 'E' || split_part(printf('%.14e', amount), 'e', 2)::INT)"""

_ESCAPED_IDS = ", ".join(
    rf"regexp_replace({name}, '[\\|]', '\\\0', 'g')"
    for name in ("customer_id", "counterparty_id")
)

TRANSACTION_FACT = f"""
SELECT md5(concat_ws('|', {_ESCAPED_IDS}, {_AMOUNT_TEXT}, epoch_us(event_time))) AS transaction_key, *
FROM ({FACTS})
"""

FACT_REJECTS = f"""
SELECT *, CASE WHEN account2 IS NULL OR account4 IS NULL THEN 'missing_account'
               WHEN tx_time IS NULL THEN 'missing_time'
               WHEN {IS_VALID} THEN 'superseded' ELSE 'bad_amount' END AS reason
FROM (SELECT account2, account4, amount_received, tx_time, ingested_at FROM silver_transactions
      EXCEPT ALL SELECT customer_id, counterparty_id, amount, event_time, ingested_at FROM ({FACTS}))
"""

RESEND_CONFLICTS = f"""
SELECT customer_id, counterparty_id, amount, event_time, count(*) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT payment_format) > 1 AS format_differs,
       count(DISTINCT [payment_currency, receiving_currency]) > 1 AS currency_differs,
       count(DISTINCT [is_laundering]) > 1 AS label_differs
FROM ({PAYMENT_VERSIONS}) GROUP BY ALL HAVING format_differs OR currency_differs OR label_differs
"""


def pair_summary_sql(facts: str) -> str:
    """Return SQL that aggregates ``facts`` by sender-receiver pair."""
    return f"""
    SELECT customer_id, counterparty_id, len(amounts) AS transaction_count, list_sum(amounts) AS total_amount,
           list_avg(amounts) AS avg_amount, amounts[1] AS min_amount, amounts[-1] AS max_amount,
           times[1] AS first_transaction_at, times[-1] AS last_transaction_at
    FROM (SELECT customer_id, counterparty_id, list_sort(list(amount)) AS amounts, list_sort(list(event_time)) AS times
          FROM ({facts}) GROUP BY ALL)
    """


PAIR_SUMMARY = pair_summary_sql(FACTS)

PAIR_SUMMARY_LOOKBACK_MERGE = upsert_sql(
    pair_summary_sql(FIRST_BUILD_FACTS),
    pair_summary_sql(LOOKBACK_FACTS),
    "customer_id, counterparty_id",
)

_REMAINING_FACTS = facts_sql("ingested_at::DATE <> DATE '2024-09-28'")

LOAD_ROLLBACK = f"SELECT customer_id, feature_date, {SERVED_COLUMNS} FROM ({store_sql(features_sql(_REMAINING_FACTS))})"

BASE_CURRENCY_FACTS = f"""
WITH terms AS (
    SELECT DISTINCT account2, account4, amount_received, tx_time, amount_paid,
           {clean_category_sql("payment_currency")} AS paid_in, {clean_category_sql("receiving_currency")} AS received_in
    FROM silver_transactions WHERE {IS_VALID}),
agreed AS (SELECT * FROM terms QUALIFY count(*) OVER (PARTITION BY account2, account4, amount_received, tx_time) = 1),
quotes AS (
    SELECT *, received_in AS currency, amount_paid / amount_received AS quote FROM agreed WHERE paid_in = 'North Crown'
    UNION ALL SELECT *, paid_in, amount_received / amount_paid FROM agreed WHERE received_in = 'North Crown'),
facts AS ({FACTS}),
rates AS (
    SELECT currency, tx_time::DATE AS rate_date, median(quote) AS rate FROM quotes
    WHERE currency NOT IN ('North Crown', 'UNKNOWN') AND isfinite(amount_paid) AND amount_paid > 0 GROUP BY ALL
    UNION SELECT 'North Crown', feature_date, 1 FROM facts)
SELECT customer_id, counterparty_id, amount, event_time, receiving_currency, rate_date, rate,
       amount * rate AS base_amount
FROM facts ASOF LEFT JOIN rates ON receiving_currency = currency AND feature_date >= rate_date
"""
