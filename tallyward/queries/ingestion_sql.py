"""DuckDB SQL for the ingestion queries."""

from tallyward.queries.common_sql import (
    FACTS,
    FEATURES,
    RUN_TIME,
    SERVED_COLUMNS,
    STORE,
    parse_any_time_sql,
    parse_ledger_time_sql,
)
from tallyward.queries.facts_sql import PAIR_SUMMARY

IS_PAYMENT_FILE = "file_path LIKE '%Trans%' AND file_path LIKE '%.csv'"
_IN_HISTORY = "file_path LIKE 'raw/%'"


def amount(expr: str) -> str:
    """Return SQL that parses a string expression as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def label(expr: str) -> str:
    """Return SQL that parses a string expression as an integer, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END"


def delivery_date_filter(partition_date: str) -> str:
    """Return a predicate matching the lines in a daily partition. The date may be a LIKE pattern."""
    return f"file_path LIKE 'partitions/{partition_date}/%'"


SPLIT_LINES = """
SELECT *, [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
FROM landing_lines WHERE line_text <> ''
"""

_FIELDS = f"""f[1] AS tx_time, f[2] AS from_bank, f[3] AS from_id, f[4] AS to_bank, f[5] AS to_id,
    {amount("f[6]")} AS amount_received, f[7] AS receiving_currency,
    {amount("f[8]")} AS amount_paid, f[9] AS payment_currency, f[10] AS payment_format,
    {label("f[11]")} AS is_laundering"""

PAYMENT_RECORDS = f"""
SELECT {_FIELDS}, file_path, line_text,
       CASE WHEN len(f) <> 11 THEN 'field_count'
            WHEN f[6] IS NOT NULL AND amount_received IS NULL OR f[8] IS NOT NULL AND amount_paid IS NULL THEN 'amount'
            WHEN f[11] IS NOT NULL AND is_laundering IS NULL THEN 'label' END AS defect
FROM ({SPLIT_LINES}) WHERE line_no > 1 AND {IS_PAYMENT_FILE}
"""


def bronze_sql(file_filter: str) -> str:
    """Return SQL that selects well-formed records from the files matching ``file_filter``."""
    return f"""
    SELECT * EXCLUDE (file_path, line_text, defect) FROM ({PAYMENT_RECORDS}) WHERE defect IS NULL AND ({file_filter})
    """


def silver_sql(file_filter: str, run_time: str) -> str:
    """Return SQL that cleans and deduplicates the files matching ``file_filter`` as a single batch."""
    return f"""
    SELECT * REPLACE ({parse_any_time_sql("tx_time")} AS tx_time) RENAME (from_id AS account2, to_id AS account4),
           {run_time} AS ingested_at
    FROM (SELECT DISTINCT * EXCLUDE (file_path, line_text, defect) FROM ({PAYMENT_RECORDS}) WHERE {file_filter})
    WHERE from_id IS NOT NULL AND to_id IS NOT NULL AND amount_paid > 0
    """


BRONZE_LOAD_FULL = bronze_sql(_IN_HISTORY)

BRONZE_QUARANTINE = f"""
SELECT file_path, line_text, defect FROM ({PAYMENT_RECORDS}) WHERE defect IS NOT NULL AND {_IN_HISTORY}
"""

BRONZE_LOAD_DAILY = bronze_sql(
    f"{_IN_HISTORY} OR {delivery_date_filter('2024-09-27')} OR {delivery_date_filter('2024-09-30')}"
)

SILVER_CLEAN_FULL = silver_sql(_IN_HISTORY, "TIMESTAMP '2024-09-17 02:00:00'")

SILVER_CLEAN_INCREMENTAL = silver_sql(
    f"""{delivery_date_filter("%")} AND split_part(file_path, '/', 2) IN (
        SELECT '2024-09-' || day FROM range(17, 31) AS days(day)
        EXCEPT SELECT partition_date FROM ingestion_manifest WHERE status = 'SUCCESS')""",
    RUN_TIME,
)


def _column_position_sql(*candidate_names: str) -> str:
    return (
        "coalesce("
        + ", ".join(f"list_position(names, '{name}')" for name in candidate_names)
        + ")"
    )


SILVER_CLEAN_OTHER_LAYOUTS = f"""
WITH lines AS (SELECT * FROM ({SPLIT_LINES}) WHERE file_path LIKE 'feeds/%/%.csv'),
headers AS (
    SELECT file_path, line_text AS header,
           list_transform(plain, lambda name, i:
               if(len([n FOR n IN plain IF n = name]) > 1, name || (i - 1), name)) AS names
    FROM (SELECT *, [replace(lower(name), ' ', '_') FOR name IN f] AS plain FROM lines WHERE line_no = 1)),
records AS (
    SELECT DISTINCT split_part(file_path, '/', 2) AS feed, header, names,
           list_transform(names, lambda name, i: CASE
               WHEN name IN ('amount', 'amount_paid', 'usd_amount', 'amount_received')
                   THEN ({amount("f[i]")} + 0)::VARCHAR
               WHEN name = 'is_laundering' THEN ({label("f[i]")})::VARCHAR ELSE f[i] END) AS v
    FROM lines JOIN headers USING (file_path) WHERE line_no > 1),
roles AS (
    SELECT feed, v[{_column_position_sql("from_id", "from_account", "fromid", "account2", "account")}] AS sender,
           v[{_column_position_sql("to_id", "to_account", "toid", "account4", "account0")}] AS receiver,
           try_cast(v[{_column_position_sql("amount", "amount_paid", "usd_amount")}] AS DOUBLE) AS amount,
           v[{_column_position_sql("timestamp", "date_time", "transaction_date")}] AS tx_time
    FROM records)
SELECT * REPLACE ({parse_any_time_sql("tx_time")} AS tx_time) FROM roles
WHERE sender IS NOT NULL AND receiver IS NOT NULL AND amount > 0
"""

SILVER_REBUILD = f"""
SELECT * REPLACE ({parse_ledger_time_sql("tx_time")} AS tx_time) RENAME (from_id AS account2, to_id AS account4),
       {RUN_TIME} AS ingested_at
FROM bronze_transactions b
WHERE length(b.tx_time) > 0 AND from_id || to_id IS NOT NULL AND isfinite(amount_received) AND amount_received > 0
"""

SILVER_TIMESTAMP_BACKFILL = f"""
WITH candidates AS (
    SELECT from_id AS account2, to_id AS account4, amount_received, list(time) AS times
    FROM (SELECT *, {parse_ledger_time_sql("tx_time")} AS time FROM bronze_transactions) WHERE time IS NOT NULL GROUP BY ALL)
SELECT s.* REPLACE (if(times IS NULL OR list_contains(times, tx_time), tx_time, list_min(times)) AS tx_time)
FROM silver_transactions s LEFT JOIN candidates USING (account2, account4, amount_received)
"""

SILVER_STAGE_RANKED = """
SELECT *, row_number() OVER (
    PARTITION BY from_bank, account2, to_bank, account4, amount_paid, tx_time
    ORDER BY ingested_at DESC, amount_received DESC NULLS LAST, receiving_currency DESC NULLS LAST,
             payment_currency DESC NULLS LAST, payment_format DESC NULLS LAST, is_laundering DESC NULLS LAST
) AS row_num
FROM silver_transactions WHERE isfinite(amount_paid) AND amount_paid > 0
"""

MEDALLION_FULL_REFRESH = f"""
WITH silver_transactions AS ({SILVER_CLEAN_FULL})
SELECT 'bronze' AS layer, count(*) AS row_count, count(DISTINCT from_id) AS customer_count,
       sum(amount_received) AS amount_total FROM ({BRONZE_LOAD_FULL})
UNION ALL SELECT 'silver', count(*), count(DISTINCT account2), sum(amount_received) FROM silver_transactions
UNION ALL SELECT 'fact', count(*), count(DISTINCT customer_id), sum(amount) FROM ({FACTS})
UNION ALL SELECT 'pairs', count(*), count(DISTINCT customer_id), sum(total_amount) FROM ({PAIR_SUMMARY})
UNION ALL SELECT 'features', count(*), count(DISTINCT customer_id), sum(tx_amount_sum_90d) FROM ({FEATURES})
UNION ALL SELECT 'store', count(*), count(DISTINCT customer_id), sum(tx_amount_sum_90d) FROM ({STORE})
"""


def _daily_silver_sql(day: str) -> str:
    pending_filter = f"'{day}' NOT IN (SELECT partition_date FROM ingestion_manifest WHERE status = 'SUCCESS')"
    return silver_sql(
        f"{delivery_date_filter(day)} AND {pending_filter}",
        f"TIMESTAMP '{day}' + INTERVAL 26 HOUR",
    )


MEDALLION_DAILY_RUN = f"""
WITH silver_transactions AS (
    {SILVER_CLEAN_FULL} UNION ALL {_daily_silver_sql("2024-09-27")} UNION ALL {_daily_silver_sql("2024-09-30")})
SELECT customer_id, feature_date, {SERVED_COLUMNS} FROM ({STORE})
"""
