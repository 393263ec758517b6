"""Brute-force DuckDB SQL for the pattern detection queries."""

from tallyward.queries.common_sql import FACTS, TRANSFERS, within_days

_DAILY_TOTALS = f"SELECT customer_id, feature_date, count(*) AS n, sum(amount) AS day_amount FROM ({FACTS}) GROUP BY ALL"
_WEEKLY_TRANSFERS = (
    f"SELECT *, date_trunc('week', feature_date)::DATE AS week_start FROM ({TRANSFERS})"
)

BASELINE_DEVIATION = f"""
WITH days AS ({_DAILY_TOTALS})
SELECT d.customer_id, d.feature_date, d.day_amount, count(*) AS baseline_days, avg(e.day_amount) AS baseline_mean,
       stddev_samp(e.day_amount) AS baseline_std, (d.day_amount - baseline_mean) / baseline_std AS z_score
FROM days d JOIN days e ON d.customer_id = e.customer_id AND d.feature_date - e.feature_date BETWEEN 1 AND 90
GROUP BY d.customer_id, d.feature_date, d.day_amount
HAVING baseline_days >= 5 AND baseline_std > baseline_mean / 1000 AND z_score > 3
"""

STRUCTURING_BURSTS = f"""
WITH near AS (SELECT * FROM ({FACTS}) WHERE amount >= 9000 AND amount < 10000)
SELECT d.*, count(*) AS near_limit_count_7d, sum(amount) AS near_limit_amount_7d,
       count(DISTINCT counterparty_id) AS counterparties_7d
FROM (SELECT DISTINCT customer_id, feature_date FROM near) d
JOIN near e ON d.customer_id = e.customer_id AND {within_days(7)} GROUP BY ALL HAVING count(*) >= 3
"""

DORMANT_REACTIVATION = f"""
WITH days AS ({_DAILY_TOTALS}),
gaps AS (
    SELECT customer_id, feature_date,
           feature_date - lag(feature_date) OVER (PARTITION BY customer_id ORDER BY feature_date) AS gap_days
    FROM days)
SELECT e.*, sum(n)::BIGINT AS tx_count_next_7d, sum(day_amount) AS amount_next_7d
FROM gaps e JOIN days d ON d.customer_id = e.customer_id AND {within_days(7)} WHERE gap_days >= 90 GROUP BY ALL
"""

FAN_IN_FAN_OUT = f"""
WITH payments AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY customer_id, counterparty_id) AS is_new FROM ({_WEEKLY_TRANSFERS})),
sides AS (SELECT customer_id AS account_id, counterparty_id AS other, 'out' AS direction, * FROM payments
          UNION ALL SELECT counterparty_id, customer_id, 'in', * FROM payments)
SELECT account_id, week_start, direction, count(DISTINCT other) AS other_accounts,
       count(DISTINCT other) FILTER (is_new) AS new_accounts, count(*) AS tx_count, sum(amount) AS total_amount
FROM sides GROUP BY ALL HAVING other_accounts >= 8
"""

STANDING_ORDERS = f"""
WITH series AS (
    SELECT customer_id, counterparty_id, amount, list_sort(list(DISTINCT feature_date)) AS days
    FROM ({FACTS}) GROUP BY ALL)
SELECT customer_id, counterparty_id, amount, len(days) AS payment_days, days[1] AS first_date, days[-1] AS last_date,
       list_min(gaps) AS min_gap_days, list_max(gaps) AS max_gap_days, max_gap_days <= min_gap_days + 3 AS is_steady
FROM (SELECT *, [days[i + 1] - days[i] FOR i IN range(1, len(days))] AS gaps FROM series)
WHERE payment_days >= 4
"""

CURRENCY_CORRIDORS = f"""
SELECT payment_currency, receiving_currency, ifnull(month, 'ALL') AS period, count(*) AS tx_count,
       count(DISTINCT customer_id) AS customers, sum(amount) AS total_amount,
       count(*) FILTER (is_laundering = 1) AS laundering_count
FROM (SELECT *, strftime(feature_date, '%Y-%m') AS month FROM ({FACTS}) WHERE payment_currency <> receiving_currency)
GROUP BY payment_currency, receiving_currency, ROLLUP (month)
"""

RAPID_PASS_THROUGH = f"""
WITH payments AS ({TRANSFERS})
SELECT * FROM (
    SELECT DISTINCT ON (p.customer_id, p.counterparty_id, p.amount, p.event_time)
           p.customer_id, p.counterparty_id, p.amount, p.event_time,
           r.customer_id AS source_id, r.event_time AS received_at, r.amount AS received_amount
    FROM payments p JOIN payments r ON r.counterparty_id = p.customer_id AND r.event_time < p.event_time
    ORDER BY r.event_time DESC, r.amount DESC, r.customer_id)
WHERE event_time <= received_at + INTERVAL 24 HOUR AND amount / received_amount BETWEEN 0.9 AND 1
"""

SCATTER_GATHER = f"""
WITH payments AS ({_WEEKLY_TRANSFERS})
SELECT a.customer_id AS source_id, b.counterparty_id AS target_id, a.week_start,
       count(DISTINCT b.customer_id) AS go_betweens
FROM payments a JOIN payments b ON a.counterparty_id = b.customer_id AND a.week_start = b.week_start
WHERE a.event_time < b.event_time AND a.customer_id <> b.counterparty_id GROUP BY ALL HAVING go_betweens >= 3
"""

ROUND_TRIP_CYCLES = f"""
WITH RECURSIVE payments AS MATERIALIZED ({TRANSFERS}),
chains AS (
    SELECT customer_id, counterparty_id, amount, event_time,
           counterparty_id AS holder, amount AS held, event_time AS returned_at, 1 AS trip_length FROM payments
    UNION
    SELECT c.customer_id, c.counterparty_id, c.amount, c.event_time,
           p.counterparty_id, p.amount, p.event_time, trip_length + 1
    FROM chains c JOIN payments p ON p.customer_id = holder AND p.event_time > returned_at
        AND p.event_time <= returned_at + INTERVAL 24 HOUR AND p.amount / held BETWEEN 0.9 AND 1
    WHERE holder <> c.customer_id AND trip_length < 6)
SELECT DISTINCT ON (customer_id, counterparty_id, amount, event_time)
       customer_id, counterparty_id, amount, event_time, trip_length, returned_at
FROM chains WHERE holder = customer_id ORDER BY trip_length, returned_at
"""
