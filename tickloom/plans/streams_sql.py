"""DuckDB reference SQL for the queries in ``streams``."""

from tickloom.plans.shared_sql import (
    WATCHLIST_ENTRIES_CTE,
    MESSAGE_POINTS_CTES,
    MESSAGES_CTES,
    METRICS,
    RESPONSES_CTES,
    boards,
    change,
    measured,
    to_utc_sql,
)

INGEST_TICKS = f"""
WITH {MESSAGES_CTES}
SELECT * EXCLUDE (broker_time) FROM sent
"""

INGEST_TICKS_RESTART = f"""
WITH {MESSAGES_CTES}
SELECT id, count(*) AS tick_count, count(DISTINCT timestamp) AS poll_count, count(price) AS priced_count,
    min(price) AS min_price, max(price) AS max_price
FROM sent GROUP BY id
"""

STREAM_PUBLISH_WATCHLISTS = f"""
WITH {RESPONSES_CTES}, {WATCHLIST_ENTRIES_CTE},
pages AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY market_cap DESC NULLS LAST, id, position) AS place
    FROM quotes JOIN entries USING (poller_id, id) QUALIFY place <= 20
)
SELECT polls.timestamp, (count(place) OVER (PARTITION BY response_id))::INT AS coin_count, place::INT AS position,
    id, current_price, market_cap
FROM polls LEFT JOIN pages USING (response_id)
"""

STREAM_DEDUP_TICKS = f"""
WITH {MESSAGES_CTES}
SELECT DISTINCT * EXCLUDE (broker_time) FROM sent
"""

STREAM_LATEST_PRICES = f"""
WITH {MESSAGE_POINTS_CTES}
SELECT id, timestamp, symbol, price FROM priced
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, price DESC, symbol DESC NULLS LAST) = 1
"""

STREAM_CANDLES = f"""
WITH {MESSAGE_POINTS_CTES}
SELECT id, date_trunc('minute', timestamp) AS minute_start, first(price ORDER BY timestamp, price) AS open,
    max(price) AS high, min(price) AS low, last(price ORDER BY timestamp, price) AS close, count(*) AS tick_count
FROM priced WHERE broker_time <= timestamp + INTERVAL 420 SECOND GROUP BY ALL
"""

STREAM_WINDOW_MOVERS = f"""
WITH {MESSAGE_POINTS_CTES},
changes AS (
    SELECT window_start, id, {change("arg_max(price, timestamp)", "arg_min(price, timestamp)")} AS change
    FROM (SELECT *, time_bucket(INTERVAL 6 MINUTE, timestamp) - to_minutes(unnest([0, 6])) AS window_start FROM points)
    WHERE timestamp < window_start + INTERVAL 7 MINUTE GROUP BY window_start, id HAVING count(*) >= 2
),
{boards("changes", within="window_start,", by="change")}
SELECT window_start, board, rank, id, change FROM boards
"""

STREAM_METRICS = f"""
WITH {MESSAGE_POINTS_CTES}, {measured("points", ties="")}
SELECT timestamp, id, price, {METRICS} FROM measured
"""

STREAM_PRICE_ALERTS = f"""
WITH RECURSIVE {MESSAGE_POINTS_CTES}, {measured("points", ties="")},
moves AS MATERIALIZED (SELECT id, timestamp, price, change_1min FROM measured WHERE abs(change_1min) >= 1),
alerts AS (
    SELECT id, min(timestamp) AS timestamp FROM moves GROUP BY id
    UNION ALL
    SELECT moves.id, min(moves.timestamp)
    FROM alerts JOIN moves ON moves.id = alerts.id AND moves.timestamp >= alerts.timestamp + INTERVAL 420 SECOND
    GROUP BY moves.id
)
SELECT * FROM moves SEMI JOIN alerts USING (id, timestamp)
"""

STREAM_POLLER_SESSIONS = f"""
WITH flagged AS (
    SELECT poller_id, status, {to_utc_sql("fetched_at")} AS time,
        time > lag(time) OVER (PARTITION BY poller_id ORDER BY time) + INTERVAL 420 SECOND AS opens
    FROM api_responses
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY poller_id ORDER BY time) AS run FROM flagged)
SELECT poller_id, min(time) AS session_start, max(time) AS session_end, count(*) AS response_count,
    count(*) FILTER (status IS NULL OR status >= 400) AS error_count, count(*) FILTER (status = 429) AS throttled_count
FROM numbered GROUP BY poller_id, run
"""

STREAM_DELIVERY_CHECK = f"""
WITH {RESPONSES_CTES}, {MESSAGES_CTES}
SELECT response_id, poller_id, count(broker_time) AS message_count, min(broker_time) AS first_broker_time,
    CASE message_count WHEN 0 THEN 'missing' WHEN 1 THEN 'delivered' ELSE 'repeated' END AS status
FROM (SELECT *, to_json([coin ->> 'id' FOR coin IN coins]) AS ids FROM polls) AS landed
LEFT JOIN (SELECT *, to_json([coin ->> 'id' FOR coin IN coins]) AS ids FROM envelopes) AS published
    ON published.timestamp = landed.timestamp AND published.ids = landed.ids
    AND broker_time BETWEEN fetched_at AND fetched_at + INTERVAL 10 SECOND
GROUP BY response_id, poller_id
"""

STREAM_TOPIC_TRAFFIC = f"""
WITH {MESSAGES_CTES}
SELECT date_trunc('minute', broker_time) AS minute_start, partition_id, count(*) AS message_count,
    count(*) FILTER (verdict NOT IN ('empty', 'accepted')) AS lost_messages,
    sum(if(verdict = 'accepted', json_array_length(document, '$.data'), 0))::BIGINT AS tick_count,
    sum(coalesce(octet_length(value), 0))::BIGINT AS byte_count
FROM opened GROUP BY ALL
"""

STREAM_SILENT_COINS = f"""
WITH {MESSAGES_CTES},
heard AS (
    SELECT id, date_trunc('minute', broker_time) AS heard_at, count(*) AS ticks
    FROM sent WHERE id IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, heard_at > lag(heard_at) OVER (PARTITION BY id ORDER BY heard_at) + INTERVAL 7 MINUTE AS opens FROM heard
),
runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY heard_at) AS run FROM marked)
SELECT id, min(heard_at) AS first_minute, max(heard_at) AS last_minute, sum(ticks)::BIGINT AS tick_count
FROM runs GROUP BY id, run
HAVING last_minute + INTERVAL 7 MINUTE < (SELECT max(heard_at) FROM heard) - INTERVAL 2 MINUTE
"""
