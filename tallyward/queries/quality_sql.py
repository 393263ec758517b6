"""DuckDB SQL for the data quality tests, profiling queries and audits."""

from tallyward.queries.common_sql import (
    FACTS,
    FEATURES,
    IS_VALID,
    STORE,
    WHITE_SPACE_CLASS,
    parse_any_time_sql,
    parse_ledger_time_sql,
)
from tallyward.queries.facts_sql import PAIR_SUMMARY, TRANSACTION_FACT
from tallyward.queries.ingestion_sql import IS_PAYMENT_FILE, PAYMENT_RECORDS

_LAYERS = {"fact": TRANSACTION_FACT, "features": FEATURES, "store": STORE}


def _schema_tests_sql(layer: str, key: str, not_null_columns: str = "") -> str:
    not_null_tests = [
        f"SELECT '{layer}', 'not_null', '{name}', count(*) FROM {layer} WHERE {name} IS NULL"
        for name in f"{key} {not_null_columns}".split()
    ]
    duplicate_keys = (
        f"SELECT {', '.join(key.split())} FROM {layer} GROUP BY ALL HAVING count(*) > 1"
    )
    unique_test = f"SELECT '{layer}', 'unique', 'key', count(*) FROM ({duplicate_keys}) WHERE COLUMNS(*) IS NOT NULL"
    return " UNION ALL ".join([*not_null_tests, unique_test])


SCHEMA_TESTS = f"""
WITH silver AS (FROM silver_transactions), fact AS ({TRANSACTION_FACT}), pairs AS ({PAIR_SUMMARY}),
     features AS ({FEATURES}), store AS ({STORE})
SELECT *, failures = 0 AS passed FROM (
    {_schema_tests_sql("silver", "account2 account4 amount_received tx_time")}
    UNION ALL {_schema_tests_sql("fact", "transaction_key", "customer_id counterparty_id amount event_time feature_date")}
    UNION ALL {_schema_tests_sql("pairs", "customer_id counterparty_id")}
    UNION ALL {_schema_tests_sql("features", "customer_id feature_date")}
    UNION ALL {_schema_tests_sql("store", "customer_id feature_date")}
    UNION ALL SELECT 'store', 'absent', 'is_laundering', count(*) FROM (DESCRIBE {STORE})
              WHERE column_name = 'is_laundering'
) AS tests(layer, test_name, subject, failures)
"""

FACT_STATS = f"""
WITH facts AS ({FACTS})
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM facts)) AS unique_customers,
       (SELECT count(*) FROM (SELECT DISTINCT counterparty_id FROM facts)) AS unique_counterparties,
       min(event_time)::DATE AS min_date, max(event_time)::DATE AS max_date,
       sum(amount) / count(*) AS avg_amount, sqrt(var_samp(amount)) AS std_amount
FROM facts
"""

FEATURE_STORE_STATS = f"""
SELECT count(DISTINCT (account2, tx_time::DATE)) AS row_count, count(DISTINCT account2) AS unique_customers,
       min(tx_time)::DATE AS min_date, max(tx_time)::DATE AS max_date
FROM silver_transactions WHERE {IS_VALID}
"""

_LAYER_SIZES = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, count(*) AS row_count,
               (SELECT count(*)::INT FROM (DESCRIBE {sql})) AS column_count FROM ({sql})"""
    for layer, sql in _LAYERS.items()
)

LAYER_FUNNEL = f"SELECT *, (SELECT count(*) FROM ({FACTS})) / nullif(row_count, 0) AS reduction FROM ({_LAYER_SIZES})"

LAYER_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, row_number() OVER ()::INT AS ordinal_position, column_name,
               replace(lower(column_type), 'varchar', 'string') AS data_type FROM (DESCRIBE {sql})"""
    for layer, sql in _LAYERS.items()
)

FACT_NULL_RATES = f"""
FROM (SELECT 1 - count(COLUMNS(* EXCLUDE ingested_at)) / nullif(count(*), 0) FROM ({FACTS}))
UNPIVOT INCLUDE NULLS (null_rate FOR column_name IN (COLUMNS(*)))
"""

FACT_PREVIEW = f"SELECT * FROM ({FACTS}) ORDER BY event_time DESC, customer_id, counterparty_id, amount LIMIT 500"

FEATURE_STORE_PREVIEW = f"""
SELECT * EXCLUDE (feature_version, source_model, feature_created_at) FROM ({STORE})
ORDER BY feature_date DESC, customer_id LIMIT 500
"""

TIMESTAMP_PROFILE = f"""
SELECT 'bronze' AS layer, count(*) AS total_rows, count(tx_time) AS not_null_rows,
       count(nullif(tx_time, '')) AS not_empty_rows, count(time) AS valid_rows,
       min(time) AS min_time, max(time) AS max_time
FROM (SELECT tx_time, {parse_ledger_time_sql("tx_time")} AS time FROM bronze_transactions)
UNION ALL
SELECT 'silver', count(*), count(tx_time), count(tx_time), count(tx_time), min(tx_time), max(tx_time)
FROM silver_transactions
"""

BRONZE_TEXT_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
               count(*) FILTER (regexp_full_match({name}, '{WHITE_SPACE_CLASS}*')) AS blank_count,
               count({name}) - blank_count AS filled_count, count(DISTINCT {name}) AS distinct_count,
               max(length({name})) AS max_length FROM bronze_transactions"""
    for name in "tx_time from_bank from_id to_bank to_id receiving_currency payment_currency payment_format".split()
)

PENDING_PARTITIONS = f"""
WITH days AS (
    SELECT day::DATE AS day FROM generate_series(DATE '2024-01-01', DATE '2024-09-30', INTERVAL 1 DAY) AS days(day)),
files AS (SELECT DISTINCT file_path FROM landing_lines WHERE {IS_PAYMENT_FILE})
SELECT day AS partition_date, count(status) AS attempts, max(processed_at) AS last_attempt_at,
       (SELECT count(*) FROM files WHERE starts_with(file_path, 'partitions/' || day || '/')) AS waiting_files
FROM days LEFT JOIN ingestion_manifest m ON m.partition_date = day::VARCHAR
GROUP BY day HAVING count(*) FILTER (status = 'SUCCESS') = 0
"""

_FOLDER = "nullif(regexp_extract(file_path, '^(raw|partitions/[^/]*)/', 1), '')"

CLEANING_RUN_METRICS = f"""
WITH records AS (
    SELECT {_FOLDER} AS folder, * EXCLUDE (file_path, line_text, defect), count(*) AS copies,
           from_id IS NOT NULL AND to_id IS NOT NULL AND amount_paid IS NOT NULL AS complete
    FROM ({PAYMENT_RECORDS}) GROUP BY ALL)
SELECT folder, ifnull(sum(copies), 0)::BIGINT AS records_read, records_read - count(copies) AS duplicates,
       count(*) FILTER (NOT complete) AS missing_field, count(*) FILTER (complete AND amount_paid <= 0) AS not_positive,
       count(*) FILTER (complete AND amount_paid > 0) AS kept,
       count(*) FILTER (complete AND amount_paid > 0 AND {parse_any_time_sql("tx_time")} IS NULL) AS kept_without_time
FROM (SELECT DISTINCT {_FOLDER} AS folder FROM landing_lines WHERE {IS_PAYMENT_FILE} AND folder IS NOT NULL)
LEFT JOIN records USING (folder) GROUP BY folder
"""

LATE_ARRIVAL_REPORT = """
WITH arrivals AS (
    SELECT ingested_at::DATE AS load_date, tx_time::DATE AS paid_on FROM silver_transactions WHERE tx_time IS NOT NULL),
loads AS (SELECT load_date, max(paid_on) AS newest FROM arrivals GROUP BY ALL),
bounds AS (SELECT load_date, (SELECT max(newest) FROM loads e WHERE e.load_date < l.load_date) AS known FROM loads l)
SELECT load_date, count(*) AS row_count, count(*) FILTER (load_date - paid_on > 1) AS late_rows,
       max(load_date - paid_on) AS max_delay_days, count(DISTINCT paid_on) AS days_touched,
       count(*) FILTER (known - paid_on > 90) AS beyond_lookback_rows
FROM arrivals JOIN bounds USING (load_date) GROUP BY load_date
"""

BRONZE_SILVER_RECONCILIATION = f"""
WITH bronze AS (
    SELECT DISTINCT * FROM (
        SELECT from_id AS account2, to_id AS account4, amount_received, {parse_any_time_sql("tx_time")} AS tx_time
        FROM bronze_transactions) WHERE {IS_VALID}),
silver AS (SELECT DISTINCT account2, account4, amount_received, tx_time FROM silver_transactions WHERE {IS_VALID})
SELECT coalesce(b.tx_time, s.tx_time)::DATE AS tx_date, count(b.account2 || s.account2) AS in_both,
       count(*) - count(s.account2) AS bronze_only, count(*) - count(b.account2) AS silver_only
FROM bronze b FULL JOIN silver s USING (account2, account4, amount_received, tx_time) GROUP BY tx_date
"""

DAILY_VOLUME_MONITOR = f"""
WITH facts AS ({FACTS}),
calendar AS (
    SELECT unnest(generate_series(
        min(feature_date), greatest(max(feature_date), DATE '2024-09-30'), INTERVAL 1 DAY))::DATE AS feature_date
    FROM facts),
days AS (SELECT feature_date, count(amount) AS tx_count FROM calendar LEFT JOIN facts USING (feature_date) GROUP BY ALL)
SELECT d.feature_date, d.tx_count, median(e.tx_count) AS usual_count,
       CASE WHEN 3 * d.tx_count < 2 * usual_count THEN 'low'
            WHEN 2 * d.tx_count > 3 * usual_count THEN 'high' WHEN usual_count IS NOT NULL THEN 'normal' END AS volume
FROM days d LEFT JOIN days e ON d.feature_date - e.feature_date IN (7, 14, 21, 28) GROUP BY d.feature_date, d.tx_count
"""

ACCOUNT_ID_VARIANTS = f"""
WITH spellings AS (
    SELECT account_id, count(*) AS mentions
    FROM (SELECT unnest([customer_id, counterparty_id]) AS account_id FROM ({FACTS})) GROUP BY ALL)
SELECT *, first_value(account_id) OVER alike AS usual_id, first_value(mentions) OVER alike AS usual_mentions
FROM spellings
WINDOW alike AS (
    PARTITION BY upper(regexp_replace(account_id, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'))
    ORDER BY mentions DESC, account_id)
QUALIFY account_id <> usual_id
"""
