"""DuckDB SQL for the graph queries that can be expressed in SQL."""

from tallyward.queries.common_sql import FACTS, TRANSFERS

ACCOUNT_NETWORKS = f"""
WITH RECURSIVE facts AS ({FACTS}),
links AS MATERIALIZED (
    SELECT customer_id AS a, counterparty_id AS b FROM facts UNION SELECT counterparty_id, customer_id FROM facts),
labels(account_id, network_id) USING KEY (account_id) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.network_id)
    FROM labels changed JOIN links ON a = changed.account_id JOIN recurring.labels known ON known.account_id = b
    WHERE changed.network_id < known.network_id GROUP BY b)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size FROM labels
"""

RISK_PROPAGATION = f"""
WITH RECURSIVE facts AS MATERIALIZED ({FACTS}),
accounts AS MATERIALIZED (
    SELECT account_id, bool_or(seed) AS is_seed, is_seed::INT / nullif(sum(is_seed::INT) OVER (), 0) AS start
    FROM (SELECT customer_id AS account_id, ifnull(is_laundering = 1, false) AS seed FROM facts
          UNION ALL SELECT counterparty_id, false FROM facts) GROUP BY account_id),
links AS MATERIALIZED (
    SELECT customer_id, counterparty_id, count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS share
    FROM facts WHERE customer_id <> counterparty_id GROUP BY customer_id, counterparty_id),
walk AS (
    SELECT 0 AS step, account_id, is_seed, start, start AS exposure FROM accounts WHERE start IS NOT NULL
    UNION ALL
    SELECT step + 1, account_id, is_seed, start, ifnull(received, 0) + start * (1 - ifnull(sum(received) OVER (), 0))
    FROM walk LEFT JOIN (
        SELECT counterparty_id AS account_id, sum(0.85 * share * exposure) AS received
        FROM walk JOIN links ON customer_id = walk.account_id GROUP BY counterparty_id) USING (account_id)
    WHERE step < 20)
SELECT account_id, is_seed, exposure FROM walk WHERE step = 20
"""

FUNDS_TRACE = f"""
WITH RECURSIVE payments AS MATERIALIZED ({TRANSFERS}),
trails AS (
    SELECT counterparty_id AS account_id, event_time AS reached_at, 1 AS hops FROM payments WHERE is_laundering = 1
    UNION
    SELECT counterparty_id, event_time, hops + 1
    FROM trails JOIN payments ON customer_id = account_id AND event_time > reached_at WHERE hops < 6)
SELECT account_id, min(hops) AS min_hops, min(reached_at) AS first_reached_at FROM trails GROUP BY account_id
"""

ACCOUNT_GRAPH_FEATURES = f"""
WITH paid AS (SELECT customer_id, counterparty_id, date_trunc('month', feature_date)::DATE AS month FROM ({TRANSFERS})),
contacts AS (
    SELECT account, other, month, bool_or(pays) AS pays, bool_or(NOT pays) AS is_paid
    FROM (SELECT customer_id AS account, counterparty_id AS other, month, true AS pays FROM paid
          UNION SELECT counterparty_id, customer_id, month, false FROM paid) GROUP BY ALL),
closed AS (
    SELECT x.account, x.month, count(*) AS found
    FROM contacts x JOIN contacts y ON x.account = y.account AND x.month = y.month AND x.other < y.other
    JOIN contacts z ON z.account = x.other AND z.other = y.other AND z.month = x.month GROUP BY ALL)
SELECT account AS account_id, month AS month_start, count(*) FILTER (pays) AS payees,
       count(*) FILTER (is_paid) AS payers, count(*) AS neighbours,
       count(*) FILTER (pays AND is_paid) AS mutual_neighbours, ifnull(max(found), 0) AS triangles,
       2 * triangles / nullif(neighbours * (neighbours - 1), 0) AS clustering
FROM contacts LEFT JOIN closed USING (account, month) GROUP BY account, month
"""
