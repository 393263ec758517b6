"""DuckDB SQL equivalents of the feature statistics queries."""

from tallyward.queries.common_sql import FACTS, FEATURES, STORE


def _unpivot_features_sql(source_sql: str, column_pattern: str) -> str:
    return f"""
    FROM (SELECT customer_id, feature_date, COLUMNS('{column_pattern}')::DOUBLE FROM ({source_sql}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('{column_pattern}')))
    """


def _pairwise_statistics_sql(source_sql: str, column_pattern: str) -> str:
    return f"""
    WITH cells AS ({_unpivot_features_sql(source_sql, column_pattern)}),
    names AS (SELECT column_name FROM (DESCRIBE {source_sql}) WHERE regexp_matches(column_name, '{column_pattern}')),
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
               1 - count(a.value) / count(*) AS null_rate, stddev_samp(a.value) AS std_dev,
               nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS r
        FROM cells a JOIN cells b USING (customer_id, feature_date) GROUP BY ALL)
    SELECT * FROM (FROM names a(feature_a), names b(feature_b)) LEFT JOIN pairs USING (feature_a, feature_b)
    """


FEATURE_CORRELATION = f"""
SELECT feature_a, feature_b, if(n > 10, r, NULL) AS correlation
FROM ({_pairwise_statistics_sql(STORE, "^tx_|^unique_counterparties|ratio|^days_since")})
"""

_LABELED_FEATURES = f"""
SELECT *, (customer_id, feature_date) IN (
    SELECT (customer_id, feature_date) FROM ({FACTS}) WHERE is_laundering = 1) AS flag
FROM ({FEATURES})
"""

FEATURE_SELECTION_REPORT = f"""
SELECT *, CASE WHEN abs(label_corr) >= 0.95 THEN 'drop_leakage'
               WHEN std_dev IS NULL OR std_dev < 1e-9 THEN 'drop_constant'
               WHEN max_abs_corr >= 0.95 THEN 'drop_redundant'
               WHEN null_rate > 0.3 THEN 'coalesce' ELSE 'keep' END AS decision
FROM (SELECT feature_a AS feature, any_value(null_rate) AS null_rate, any_value(std_dev) AS std_dev,
             max(abs(r)) FILTER (feature_b < feature_a AND feature_b <> 'flag') AS max_abs_corr,
             max(r) FILTER (feature_b = 'flag') AS label_corr
      FROM ({_pairwise_statistics_sql(_LABELED_FEATURES, "[0-9]d$|^days_since|^flag$")})
      WHERE feature_a <> 'flag' GROUP BY feature_a)
"""

FEATURE_INFORMATION_VALUE = f"""
WITH labels AS (
    SELECT customer_id, feature_date, bool_or(is_laundering = 1) AS positive
    FROM ({FACTS}) WHERE is_laundering IN (0, 1) GROUP BY ALL),
bins AS (
    SELECT feature, len([edge FOR edge IN range(-10, 30) IF value + 1e-9 >= 2 ** edge]) AS bin,
           count(*) FILTER (positive) + 0.5::DOUBLE AS bad, count(*) FILTER (NOT positive) + 0.5::DOUBLE AS good
    FROM ({_unpivot_features_sql(FEATURES, "[0-9]d$|^days_since")}) JOIN labels USING (customer_id, feature_date)
    GROUP BY ALL),
shares AS (
    SELECT feature, bad / sum(bad) OVER same AS p, good / sum(good) OVER same AS q
    FROM bins WINDOW same AS (PARTITION BY feature))
SELECT feature, count(*) AS bins, sum((p - q) * (ln(p) - ln(q))) AS information_value FROM shares GROUP BY feature
"""

_DRIFT_FEATURES_PATTERN = (
    "^(tx_count_7d|unique_counterparties_30d|tx_amount_max_7d|days_since_last_tx)$"
)

FEATURE_DRIFT = f"""
WITH binned AS (
    SELECT feature, date_trunc('month', feature_date)::DATE AS month_start,
           len([edge FOR edge IN range(30) IF value >= 2 ** edge]) AS reached
    FROM ({_unpivot_features_sql(STORE, _DRIFT_FEATURES_PATTERN)})),
shares AS (
    SELECT feature, month_start, bin, count(*) AS row_count,
           (count(*) FILTER (reached = bin) + 0.5) / (count(*) + 15.5) AS share
    FROM binned, range(31) AS bins(bin) GROUP BY ALL)
SELECT p.feature, p.month_start, p.row_count, sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p
JOIN shares q ON p.feature = q.feature AND p.bin = q.bin AND p.month_start = q.month_start + INTERVAL 1 MONTH
GROUP BY ALL
"""
