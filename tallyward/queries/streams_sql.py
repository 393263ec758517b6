"""DuckDB SQL equivalents of the streaming jobs' output after all input has been processed."""

from tallyward.queries.common_sql import facts_sql
from tallyward.queries.ingestion_sql import PAYMENT_RECORDS, delivery_date_filter
from tallyward.queries.risk_sql import LATEST_SCORES

_ON_TIME_FACTS = facts_sql(
    "ingested_at BETWEEN event_time AND event_time + INTERVAL 72 HOUR"
)

STREAM_FILE_INGEST = f"""
SELECT * EXCLUDE (file_path, line_text, defect), split_part(file_path, '/', 2) AS partition_date
FROM ({PAYMENT_RECORDS}) WHERE defect IS NULL AND {delivery_date_filter("%")}
"""

STREAM_DAILY_ACTIVITY = f"""
SELECT customer_id, feature_date, len(amounts) AS tx_count_1d, list_sum(amounts) AS tx_amount_sum_1d,
       list_avg(amounts) AS tx_amount_avg_1d, amounts[1] AS tx_amount_min_1d, amounts[-1] AS tx_amount_max_1d
FROM (SELECT customer_id, feature_date, list_sort(list(amount)) AS amounts FROM ({_ON_TIME_FACTS}) GROUP BY ALL)
"""

STREAM_RISK_ALERTS = f"SELECT * FROM ({LATEST_SCORES}) WHERE risk_score >= 70"

STREAM_PAYMENT_BURSTS = f"""
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS gap
    FROM ({_ON_TIME_FACTS})),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY customer_id ORDER BY event_time) AS burst
    FROM gaps)
SELECT customer_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS tx_count, sum(amount) AS total_amount
FROM numbered GROUP BY customer_id, burst HAVING count(*) >= 5
"""
