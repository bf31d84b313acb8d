"""DuckDB reference SQL for the exact (non-approximate) queries in ``market``."""

from tickloom.plans.shared_sql import (
    CLOSES_CTES,
    WATCHLIST_ENTRIES_CTE,
    READABLE_CTE,
    RETURNS_CTES,
    correlation,
)

_PAIRS_CTES = f"""{RETURNS_CTES}, {WATCHLIST_ENTRIES_CTE},
watched AS (
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS list_count
    FROM entries AS a JOIN entries AS b ON a.poller_id = b.poller_id AND a.id < b.id GROUP BY ALL
),
pairs AS MATERIALIZED (
    SELECT id_a, id_b, count(*) AS minute_count, {correlation("a.ret", "b.ret")} AS correlation, list_count
    FROM watched
    JOIN returns AS a ON a.id = id_a
    JOIN returns AS b ON b.id = id_b AND b.minute_start = a.minute_start
    GROUP BY id_a, id_b, list_count
    HAVING minute_count >= 20 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
)"""

MARKET_DOMINANCE = f"""
WITH {READABLE_CTE},
caps AS (
    SELECT date_trunc('hour', timestamp) AS hour_start, id,
        last(market_cap ORDER BY timestamp, market_cap) AS market_cap
    FROM readable WHERE id IS NOT NULL AND market_cap > 0 GROUP BY ALL
),
ranked AS (
    SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY hour_start) AS share,
        (row_number() OVER (PARTITION BY hour_start ORDER BY market_cap DESC, id))::INT AS cap_rank
    FROM caps
)
SELECT now.*, before.cap_rank AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS before ON before.id = now.id AND before.hour_start = now.hour_start - INTERVAL 1 HOUR
"""

MARKET_INDEX = f"""
WITH {RETURNS_CTES},
weights AS (
    SELECT id, date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS minute_start, max(market_cap)::DOUBLE AS weight
    FROM priced GROUP BY ALL HAVING weight > 0
)
SELECT minute_start, count(*) AS coin_count, exp(sum(weight * ret) / sum(weight)) AS growth,
    100 * product(growth) OVER (ORDER BY minute_start) AS index_level
FROM returns JOIN weights USING (id, minute_start) GROUP BY minute_start
"""

MARKET_BREADTH = f"""
WITH {RETURNS_CTES}
SELECT minute_start, count(*) FILTER (ratio > 1) AS advancers, count(*) FILTER (ratio < 1) AS decliners,
    count(*) FILTER (ratio = 1) AS unchanged, median(ratio) AS median_ratio,
    (sum(advancers - decliners) OVER (ORDER BY minute_start))::BIGINT AS advance_line
FROM returns GROUP BY minute_start
"""

CROSS_RATES = f"""
WITH {CLOSES_CTES},
units AS (SELECT * FROM closes WHERE id = (SELECT id FROM closes GROUP BY id ORDER BY count(*) DESC, id LIMIT 1))
SELECT closes.id, minute_start, closes.close, units.id AS base_id, closes.close / units.close AS rate
FROM closes JOIN units USING (minute_start) WHERE closes.id <> units.id
"""

VOLUME_SURGES = f"""
WITH {READABLE_CTE},
volumes AS (
    SELECT id, date_trunc('hour', timestamp) AS hour_start,
        last(total_volume ORDER BY timestamp, total_volume) AS volume
    FROM readable WHERE id IS NOT NULL AND total_volume > 0 AND isfinite(total_volume) GROUP BY ALL
)
SELECT *, median(volume) OVER earlier AS usual_volume, (count(*) OVER earlier)::INT AS history_hours,
    volume / usual_volume AS ratio
FROM volumes
WINDOW earlier AS (
    PARTITION BY id ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY history_hours >= 2 AND ratio > 1.5
"""

COIN_BETA = f"""
WITH {RETURNS_CTES},
medians AS (SELECT minute_start, median(ret) AS market FROM returns GROUP BY ALL HAVING count(*) >= 5)
SELECT id, count(*) AS minute_count,
    CASE WHEN min(market) = max(market) THEN NULL WHEN min(ret) = max(ret) THEN 0
        ELSE regr_slope(ret, market) END AS beta,
    if(min(market) < max(market) AND min(ret) < max(ret), {correlation("ret", "market")}, NULL) AS correlation
FROM returns JOIN medians USING (minute_start) GROUP BY id HAVING minute_count >= 20
"""

WATCHLIST_VALUE_AT_RISK = f"""
WITH {RETURNS_CTES}, {WATCHLIST_ENTRIES_CTE},
minutes AS (
    SELECT poller_id, avg(ratio) AS growth
    FROM (SELECT *, count(*) OVER (PARTITION BY poller_id) AS list_size FROM entries) JOIN returns USING (id)
    GROUP BY poller_id, list_size, minute_start HAVING 2 * count(*) >= list_size
),
tails AS (
    SELECT poller_id, count(*) AS minute_count, list(growth ORDER BY growth)[:ceil(count(*) / 20)::INT] AS worst
    FROM minutes GROUP BY poller_id HAVING minute_count >= 20
)
SELECT poller_id, minute_count, 1 - worst[-1] AS value_at_risk, 1 - list_avg(worst) AS expected_shortfall FROM tails
"""

WATCHLIST_CORRELATIONS = f"""
WITH {_PAIRS_CTES}
SELECT * FROM pairs
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_PAIRS_CTES},
links AS (SELECT unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS other FROM pairs WHERE correlation >= 0.6),
reached AS (
    SELECT DISTINCT id, id AS member FROM returns
    UNION
    SELECT reached.id, other FROM reached JOIN links ON links.id = member
)
SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""
