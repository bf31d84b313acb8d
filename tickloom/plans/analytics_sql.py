"""DuckDB reference SQL for the queries in ``analytics``, at their default as-of times."""

from tickloom.plans.shared_sql import (
    WATCHLIST_ENTRIES_CTE,
    MESSAGES_CTES,
    METRICS,
    POINTS_CTES,
    READABLE_CTE,
    RESPONSES_CTES,
    boards,
    change,
    measured,
    readable,
)

_CYCLE_CTES = f"""{READABLE_CTE},
seen AS (SELECT * FROM readable WHERE timestamp >= '2025-03-05 23:53:00'),
{measured()}"""

ANALYTICS_CYCLE = f"""
WITH {_CYCLE_CTES}
SELECT timestamp, id, symbol, price, {METRICS} FROM measured
"""

METRICS_REPORT = f"""
WITH {_CYCLE_CTES}
SELECT (row_number() OVER (ORDER BY timestamp, id NULLS FIRST, seq))::INT AS line_no,
    timestamp, id, symbol, price, {METRICS}
FROM measured QUALIFY line_no <= 20
"""

TOP_MOVERS = f"""
WITH {_CYCLE_CTES}, {boards()}
SELECT board, rank, id, symbol, timestamp, price, change_5min FROM boards
"""

ROBUST_TOP_MOVERS = f"""
WITH {POINTS_CTES},
seconds AS (
    SELECT id, date_trunc('second', timestamp) AS second, max(price) AS price
    FROM points WHERE timestamp BETWEEN '2025-03-05 23:53:00' AND '2025-03-06' GROUP BY ALL
),
earlier AS (
    SELECT id, median(price) AS base
    FROM seconds WHERE second <= '2025-03-05 23:55:00' GROUP BY id HAVING count(*) >= 3
),
later AS (
    SELECT id, median(price) AS price
    FROM seconds WHERE second >= '2025-03-05 23:58:00' GROUP BY id HAVING count(*) >= 3
),
changes AS (SELECT *, {change("price", "base")} AS change FROM earlier JOIN later USING (id)),
{boards("changes", by="change")}
SELECT board, rank, id, base, price, change FROM boards
"""

WATCHLIST_LEADERBOARDS = f"""
WITH {_CYCLE_CTES}, {WATCHLIST_ENTRIES_CTE},
listed AS (SELECT * FROM entries JOIN measured USING (id) WHERE seq = tick_count),
{boards("listed", within="poller_id,")}
SELECT poller_id, board, rank, id, symbol, change_5min FROM boards
"""

BACKLOG_CATCH_UP = f"""
WITH {MESSAGES_CTES},
{readable("(FROM ticks UNION ALL BY NAME FROM sent)")},
seen AS (SELECT * FROM readable WHERE timestamp BETWEEN '2025-03-05 23:57:00' AND '2025-03-06 00:04:00'),
{measured()}
SELECT id, tick_count, timestamp, price, change_5min FROM measured WHERE seq = tick_count
"""

RESPONSES_TO_LEADERBOARDS = f"""
WITH {RESPONSES_CTES},
seen AS (
    SELECT date_trunc('second', fetched_at) AS timestamp, id, symbol, current_price AS price
    FROM quotes WHERE fetched_at >= '2025-03-06 23:53:00'
),
{measured()}, {boards()}
SELECT id, tick_count, timestamp, price, change_5min,
    (SELECT rank FROM boards WHERE board = 'gainers' AND boards.id IS NOT DISTINCT FROM measured.id) AS gainer_rank,
    (SELECT rank FROM boards WHERE board = 'losers' AND boards.id IS NOT DISTINCT FROM measured.id) AS loser_rank
FROM measured WHERE seq = tick_count
"""
