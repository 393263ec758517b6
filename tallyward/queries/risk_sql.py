"""DuckDB SQL equivalents of the risk queries."""

from tallyward.queries.common_sql import (
    FACTS,
    FIRST_BUILD_TIME,
    SCORED_STORE,
    STORE,
    TRANSFERS,
    round_half_up_sql,
)

RISK_SCORES = f"SELECT customer_id, feature_date, risk_score, alert_level, primary_signal FROM ({SCORED_STORE})"

RISK_SCORE_BREAKDOWN = f"""
SELECT customer_id, feature_date, risk_score, least(3 * velocity_spike_ratio_7d, 30) AS velocity_points,
       25 * cross_currency_ratio_30d AS cross_currency_points,
       least(2.5 * amount_max_to_avg_ratio_7d, 20) AS outlier_points,
       15 - 15 * counterparty_concentration_30d AS concentration_points,
       least(900 * tx_count_7d / tx_count_90d, 10) AS recent_share_points
FROM ({SCORED_STORE}) WHERE risk_score >= 70
"""

LATEST_SCORES = f"SELECT DISTINCT ON (customer_id) * FROM ({RISK_SCORES}) ORDER BY feature_date DESC"

_SNAPSHOT = (
    f"SELECT * FROM ({SCORED_STORE}) QUALIFY feature_date = max(feature_date) OVER ()"
)

_ROUNDED_RATIOS = ", ".join(
    f"{round_half_up_sql(name, 2)} AS {name}"
    for name in (
        "velocity_spike_ratio_7d",
        "cross_currency_ratio_30d",
        "amount_max_to_avg_ratio_7d",
        "counterparty_concentration_30d",
    )
)

TOP_SUSPICIOUS_ACCOUNTS = f"""
SELECT row_number() OVER (
    ORDER BY risk_score DESC, velocity_spike_ratio_7d DESC, tx_count_7d DESC, customer_id)::INT AS risk_rank, *
FROM (SELECT customer_id, feature_date, risk_score, alert_level, {_ROUNDED_RATIOS},
             tx_count_7d, tx_count_90d, days_since_last_tx, primary_signal FROM ({_SNAPSHOT}))
QUALIFY risk_rank <= 20
"""

ALERT_SUMMARY = f"""
SELECT any_value(feature_date) AS latest_feature_date, count(*) FILTER (alert_level = 'Critical') AS critical_alerts,
       count(*) FILTER (alert_level IN ('Critical', 'High')) AS active_alerts,
       count(*) FILTER (alert_level <> 'Monitor') AS monitored_accounts,
       max(risk_score) AS max_risk_score, {round_half_up_sql("avg(risk_score)", 1)} AS avg_risk_score
FROM ({_SNAPSHOT})
"""

ALERT_MESSAGES = f"""
SELECT risk_rank, customer_id, printf('%s | score %.1f', alert_level, risk_score) AS severity_label,
       printf('Customer %s on %s: %s. 7d activity=%,d, cross-currency ratio 30d=%.2f.',
              customer_id, feature_date::VARCHAR, primary_signal, tx_count_7d, cross_currency_ratio_30d) AS message
FROM ({TOP_SUSPICIOUS_ACCOUNTS}) WHERE risk_rank <= 5 AND risk_score >= 70
"""

BEHAVIOUR_EVOLUTION = f"""
SELECT customer_id, feature_date, tx_count_7d, {round_half_up_sql("tx_count_90d / 90 * 7", 2)} AS tx_count_90d_baseline_7d,
       tx_amount_sum_7d, {round_half_up_sql("tx_amount_sum_90d / 90 * 7", 2)} AS tx_amount_90d_baseline_7d,
       cross_currency_ratio_30d, velocity_spike_ratio_7d, risk_score
FROM ({SCORED_STORE}) SEMI JOIN ({TOP_SUSPICIOUS_ACCOUNTS}) USING (customer_id)
"""

ASOF_RISK_SNAPSHOT = f"""
SELECT DISTINCT ON (customer_id) customer_id, feature_date, DATE '2024-08-31' - feature_date AS age_days,
       risk_score, alert_level, primary_signal
FROM ({RISK_SCORES}) WHERE age_days >= 0 ORDER BY feature_date DESC
"""

ALERT_EPISODES = f"""
WITH marked AS (
    SELECT *, (lag(risk_score) OVER days >= 70 AND feature_date - lag(feature_date) OVER days <= 7) IS NOT TRUE AS opens
    FROM ({RISK_SCORES}) WINDOW days AS (PARTITION BY customer_id ORDER BY feature_date)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY feature_date) AS episode
    FROM marked WHERE risk_score >= 70)
SELECT customer_id, min(feature_date) AS start_date, max(feature_date) AS end_date, count(*) AS alert_days,
       max(risk_score) AS peak_score, first(feature_date ORDER BY risk_score DESC, feature_date) AS peak_date,
       first(primary_signal ORDER BY risk_score DESC, feature_date) AS peak_signal
FROM numbered GROUP BY customer_id, episode
"""

RISK_SCORE_BACKTEST = f"""
WITH labelled AS (
    SELECT customer_id, feature_date, risk_score, bool_or(is_laundering = 1) AS positive
    FROM ({RISK_SCORES}) JOIN ({FACTS}) USING (customer_id, feature_date) WHERE is_laundering IN (0, 1) GROUP BY ALL)
SELECT threshold::INT AS threshold, count(*) FILTER (positive AND risk_score >= threshold) AS true_alerts,
       count(*) FILTER (NOT positive AND risk_score >= threshold) AS false_alerts,
       count(*) FILTER (positive AND risk_score < threshold) AS missed,
       true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
       true_alerts / nullif(true_alerts + missed, 0) AS alert_recall
FROM range(0, 101, 5) AS thresholds(threshold) LEFT JOIN labelled ON true GROUP BY thresholds.threshold
"""

RISK_SIGNAL_SATURATION = f"""
WITH ratios AS (
    SELECT velocity_spike_ratio_7d / 10 AS velocity, cross_currency_ratio_30d AS cross_currency,
           amount_max_to_avg_ratio_7d / 8 AS outlier, 1 - counterparty_concentration_30d AS concentration,
           90 * tx_count_7d / tx_count_90d AS recent_share
    FROM ({STORE}))
SELECT signal, avg(least(ratio, 1)) AS mean_strength, count(*) FILTER (ratio <= 1e-9) / count(*) AS silent_share,
       count(*) FILTER (ratio >= 1 - 1e-9) / count(*) AS capped_share
FROM (UNPIVOT ratios ON COLUMNS(*) INTO NAME signal VALUE ratio) GROUP BY signal
"""

ALERT_LEVEL_TRANSITIONS = f"""
WITH scores AS ({RISK_SCORES})
SELECT a.alert_level AS from_level, b.alert_level AS to_level, count(*) AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_level) AS share
FROM scores a ASOF JOIN scores b ON a.customer_id = b.customer_id AND a.feature_date < b.feature_date
GROUP BY from_level, to_level
"""

ALERT_RESTATEMENTS = f"""
WITH known AS (SELECT * FROM silver_transactions WHERE ingested_at < {FIRST_BUILD_TIME}),
earlier AS (WITH silver_transactions AS (FROM known) {RISK_SCORES})
SELECT customer_id, feature_date, earlier.risk_score AS earlier_score, later.risk_score AS current_score,
       if(current_score >= 70, 'raised', 'withdrawn') AS change
FROM ({RISK_SCORES}) later LEFT JOIN earlier USING (customer_id, feature_date)
WHERE feature_date < (SELECT max(ingested_at)::DATE FROM known)
  AND (ifnull(earlier_score, 0) >= 70) <> (current_score >= 70)
"""

ENTITY_RISK_ROLLUP = f"""
SELECT entity_id, count(*) AS accounts, count(risk_score) AS scored_accounts,
       count(*) FILTER (risk_score >= 70) AS alert_accounts, max(risk_score) AS max_risk_score,
       first(customer_id ORDER BY risk_score DESC NULLS LAST, customer_id) AS riskiest_account
FROM (SELECT DISTINCT entity_id, account_id FROM bank_accounts WHERE entity_id IS NOT NULL AND account_id IS NOT NULL)
LEFT JOIN ({LATEST_SCORES}) ON customer_id = account_id GROUP BY entity_id
"""

UNKNOWN_HOLDER_ACCOUNTS = f"""
WITH facts AS ({FACTS}),
unknown AS (
    SELECT unnest([customer_id, counterparty_id]) AS account_id FROM facts
    EXCEPT SELECT account_id FROM bank_accounts WHERE entity_id IS NOT NULL)
SELECT account_id, count(*) FILTER (customer_id = account_id) AS payments_sent,
       count(*) FILTER (counterparty_id = account_id) AS payments_received, max(event_time) AS last_payment_at,
       count(*) FILTER (is_laundering = 1) > 0 AS seen_laundering,
       if(account_id IN (SELECT account_id FROM bank_accounts), 'no_holder', 'not_registered') AS gap
FROM unknown JOIN facts ON account_id IN (customer_id, counterparty_id) GROUP BY account_id
"""

OWN_ACCOUNT_TRANSFERS = f"""
WITH holdings AS (SELECT DISTINCT entity_id, account_id FROM bank_accounts)
SELECT s.entity_id, count(DISTINCT (customer_id, counterparty_id)) AS account_pairs, count(*) AS tx_count,
       sum(amount) AS total_amount, count(*) FILTER (is_laundering = 1) AS laundering_count
FROM ({TRANSFERS}) JOIN holdings s ON s.account_id = customer_id
JOIN holdings r ON r.account_id = counterparty_id AND r.entity_id = s.entity_id GROUP BY ALL
"""

ALERT_CASE_FILES = f"""
WITH episodes AS (SELECT customer_id AS who, start_date, end_date, peak_score FROM ({ALERT_EPISODES})),
alerts AS (SELECT customer_id AS alerted, feature_date AS day FROM ({RISK_SCORES}) WHERE risk_score >= 70),
evidence AS (
    SELECT episodes.*, amount, customer_id = who AS sent, counterparty_id = who AS received,
           CASE WHEN NOT received THEN counterparty_id WHEN NOT sent THEN customer_id END AS other
    FROM episodes JOIN (SELECT *, unnest(list_distinct([customer_id, counterparty_id])) AS party FROM ({FACTS}))
        ON party = who AND end_date - feature_date BETWEEN 0 AND 89),
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY who, start_date, other, sent) AS times,
           EXISTS (FROM alerts WHERE alerted = other AND end_date - day BETWEEN 0 AND 89) AS other_alerted
    FROM evidence)
SELECT who AS customer_id, start_date, end_date, peak_score,
       count(*) FILTER (sent) AS out_count, ifnull(sum(amount) FILTER (sent), 0) AS out_amount,
       count(*) FILTER (received) AS in_count, ifnull(sum(amount) FILTER (received), 0) AS in_amount,
       first(other ORDER BY times DESC, other) FILTER (NOT received) AS main_payee,
       first(other ORDER BY times DESC, other) FILTER (NOT sent) AS main_payer,
       count(DISTINCT other) AS contacts, count(DISTINCT other) FILTER (other_alerted) AS alerted_contacts
FROM weighed GROUP BY ALL
"""
