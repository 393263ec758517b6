"""DuckDB SQL equivalents of the run audit reports."""

_RANKED_ROWS = """
SELECT *, dense_rank() OVER (ORDER BY feature_created_at DESC)::INT AS run_rank
FROM feature_store_audit QUALIFY run_rank < 3
"""

RECENT_RUNS = f"""
SELECT run_rank, run_ts, len(days) AS rows_touched, list_unique(customers)::BIGINT AS customers_touched,
       list_min(days) AS min_feature_date, list_max(days) AS max_feature_date,
       list_unique(days)::BIGINT AS affected_days
FROM (SELECT run_rank, feature_created_at AS run_ts, list(customer_id) AS customers, list(feature_date) AS days
      FROM ({_RANKED_ROWS}) GROUP BY ALL)
"""

RUN_COMPARISON = f"""
WITH runs AS ({RECENT_RUNS})
SELECT l.run_ts AS latest_run_ts, p.run_ts AS previous_run_ts, l.rows_touched - p.rows_touched AS rows_delta,
       l.customers_touched - p.customers_touched AS customers_delta,
       100 * rows_delta / p.rows_touched AS rows_change_pct,
       100 * customers_delta / p.customers_touched AS customers_change_pct
FROM runs l JOIN runs p ON p.run_rank = l.run_rank + 1
"""

RUN_FOOTPRINT = f"""
SELECT ['Latest incremental run', 'Previous incremental run'][run_rank] AS run_label, feature_date,
       len(customers) AS rows_touched, list_unique(customers)::BIGINT AS customers_touched
FROM (SELECT run_rank, feature_date, list(customer_id) AS customers FROM ({_RANKED_ROWS}) GROUP BY ALL)
"""

RUN_FOOTPRINT_DELTA = f"""
SELECT feature_date, count(*) FILTER (run_rank = 1) AS latest_rows, count(*) FILTER (run_rank = 2) AS previous_rows,
       latest_rows - previous_rows AS net_change
FROM ({_RANKED_ROWS}) WHERE (SELECT count(DISTINCT feature_created_at) FROM feature_store_audit) > 1
GROUP BY feature_date
"""

RUN_FOOTPRINT_TOP_CHANGES = f"""
SELECT row_number() OVER (ORDER BY abs(net_change) DESC, feature_date)::INT AS change_rank, feature_date, net_change
FROM ({RUN_FOOTPRINT_DELTA}) QUALIFY change_rank <= 10
"""

FEATURE_FRESHNESS = """
SELECT feature_date, len(stamps) AS row_count, list_unique(stamps)::BIGINT AS runs,
       stamps[1] AS oldest_run_ts, stamps[-1] AS newest_run_ts
FROM (SELECT feature_date, list_sort(list(feature_created_at)) AS stamps FROM feature_store_audit GROUP BY ALL)
"""
