"""DuckDB reference SQL for the queries in ``history``."""

from tickloom.plans.shared_sql import (
    IS_PRICED,
    MESSAGES_CTES,
    POINTS_CTES,
    READABLE_CTE,
    measured,
    readable,
    parse_timestamp_sql,
)

_LATEST_FIRST_ORDER = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in (
        "timestamp",
        "price",
        "symbol",
        "market_cap",
        "total_volume",
        "high_24h",
        "low_24h",
        "last_updated",
    )
)

PRICE_CHANGES_HISTORY = f"""
WITH {READABLE_CTE}, {measured("readable")}
SELECT id, seq, timestamp, price, change_1min, change_5min FROM measured
"""

MOVING_STATS_HISTORY = f"""
WITH {READABLE_CTE}, {measured("readable")}
SELECT id, seq, timestamp, price, sma, ema, volatility FROM measured
"""

LATEST_SNAPSHOT = f"""
WITH {READABLE_CTE}
SELECT * FROM readable QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_LATEST_FIRST_ORDER}) = 1
"""

SYMBOL_HISTORY = f"""
WITH {READABLE_CTE},
symbols AS (
    SELECT id, timestamp, max(symbol) AS symbol FROM readable WHERE id IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL
),
flagged AS (
    SELECT *, symbol IS DISTINCT FROM lag(symbol) OVER (PARTITION BY id ORDER BY timestamp) AS opens FROM symbols
),
runs AS (SELECT *, (count_if(opens) OVER (PARTITION BY id ORDER BY timestamp))::INT AS version FROM flagged)
SELECT id, version, symbol, min(timestamp) AS valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS time_count
FROM runs GROUP BY id, version, symbol
"""

COIN_DIRECTORY = f"""
WITH {READABLE_CTE},
coins AS (
    SELECT id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
        last(symbol ORDER BY timestamp, symbol) FILTER (symbol IS NOT NULL) AS symbol,
        last(market_cap ORDER BY timestamp, market_cap) FILTER (market_cap > 0) AS market_cap
    FROM readable WHERE id IS NOT NULL GROUP BY id
)
SELECT *, if(symbol IS NULL, NULL, count(*) OVER (PARTITION BY symbol)) AS sharing_count,
    if(symbol IS NULL, NULL, first(id) OVER (PARTITION BY symbol ORDER BY market_cap DESC NULLS LAST, id)) AS primary_id
FROM coins
"""

TICK_QUALITY_PROFILE = f"""
SELECT ({parse_timestamp_sql("timestamp")})::DATE AS tick_date, count(*) AS tick_count,
    count(*) - count(DISTINCT ticks) AS repeated_rows,
    count(*) FILTER (id IS NULL) AS null_ids, count(*) FILTER (price IS NULL) AS null_prices,
    count(*) FILTER (price <= 0) AS nonpositive_prices,
    count(*) FILTER (market_cap IS NULL OR market_cap <= 0) AS missing_caps,
    count(*) FILTER (low_24h IS NOT NULL AND high_24h IS NOT NULL AND (price < low_24h OR price > high_24h))
        AS outside_range
FROM ticks GROUP BY ALL
"""

TICK_DEDUP = f"""
WITH {READABLE_CTE}
SELECT *, count(*) OVER instant AS copies, count(DISTINCT price) OVER instant > 1 AS price_conflict
FROM readable WHERE id IS NOT NULL
WINDOW instant AS (PARTITION BY id, timestamp) QUALIFY row_number() OVER (instant ORDER BY {_LATEST_FIRST_ORDER}) = 1
"""

TICK_GAPS = f"""
WITH {READABLE_CTE},
times AS (SELECT DISTINCT id, date_trunc('second', timestamp) AS gap_end FROM readable WHERE id IS NOT NULL)
SELECT id, lag(gap_end) OVER (PARTITION BY id ORDER BY gap_end) AS gap_start, gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds, gap_seconds // 30 - 1 AS missed_polls
FROM times QUALIFY gap_seconds >= 60
"""

STALE_QUOTES = f"""
WITH {READABLE_CTE}
SELECT id, updated_at, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
    count(DISTINCT timestamp) AS poll_count,
    date_diff('second', date_trunc('second', updated_at), date_trunc('second', last_seen)) AS age_seconds
FROM (SELECT *, {parse_timestamp_sql("last_updated")} AS updated_at FROM readable WHERE id IS NOT NULL)
GROUP BY id, updated_at HAVING poll_count >= 3 AND age_seconds > 420
"""

PRICE_SPIKES = f"""
WITH {POINTS_CTES}
SELECT id, timestamp, price, median(price) OVER near AS local_median, price / local_median AS ratio
FROM points WINDOW near AS (PARTITION BY id ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER near >= 5 AND (ratio > 1.2 OR ratio < 0.8)
"""

CHANGE_SPAN_AUDIT = f"""
WITH {READABLE_CTE},
spans AS (
    SELECT id, epoch(timestamp - lag(timestamp, 10) OVER (PARTITION BY id ORDER BY timestamp)) AS seconds FROM readable
)
SELECT id, count(*) AS change_count, min(seconds) AS min_seconds, avg(seconds) AS mean_seconds,
    max(seconds) AS max_seconds, count(*) FILTER (seconds < 240) AS too_short_count,
    count(*) FILTER (seconds > 360) AS too_long_count
FROM spans WHERE seconds IS NOT NULL GROUP BY id
"""

REPAIRED_TICK_TIMES = f"""
WITH {READABLE_CTE},
sightings AS (
    SELECT *, {parse_timestamp_sql("last_updated")} AS updated_at,
        (15 * floor(epoch(timestamp - updated_at) / 900 + 0.5))::BIGINT AS offset_minutes,
        timestamp - to_minutes(offset_minutes) AS utc_time
    FROM readable WHERE id IS NOT NULL
)
SELECT id, timestamp, price, try_cast(offset_minutes AS INT) AS offset_minutes, utc_time FROM sightings
QUALIFY bool_and(epoch(utc_time - updated_at) BETWEEN -5 AND 90) OVER (PARTITION BY id, updated_at)
    AND offset_minutes <> 0 AND offset_minutes BETWEEN -12 * 60 AND 14 * 60
"""

ID_VARIANTS = """
SELECT id, first(id) OVER (coin ORDER BY count(*) DESC, id <> lower(trim(id, ' ')), id) AS main_id,
    count(*) AS tick_count,
    count(*) / sum(count(*)) OVER coin AS share
FROM ticks WHERE id IS NOT NULL GROUP BY id WINDOW coin AS (PARTITION BY lower(trim(id, ' '))) QUALIFY id <> main_id
"""

CURATED_TICKS = f"""
WITH cleaned AS (
    SELECT {parse_timestamp_sql("timestamp")} AS time, {parse_timestamp_sql("last_updated")} AS updated, price,
        nullif(translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS coin
    FROM ticks
),
checked AS (
    SELECT time AS timestamp, coin AS id, price, CASE
        WHEN time IS NULL THEN 'bad_time'
        WHEN coin IS NULL THEN 'no_id'
        WHEN price IS NULL OR price <= 0 OR NOT isfinite(price) THEN 'bad_price'
        WHEN abs(epoch(date_trunc('second', time)) - epoch(date_trunc('second', updated))) > 420 THEN 'untimely'
    END AS verdict
    FROM cleaned
),
rated AS (
    SELECT timestamp, id, price,
        count(*) OVER near >= 5 AND price / median(price) OVER near NOT BETWEEN 0.8 AND 1.2 AS is_spike
    FROM checked WHERE verdict IS NULL
    WINDOW near AS (PARTITION BY id ORDER BY timestamp, price ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
FROM checked WHERE verdict IS NOT NULL
UNION ALL
SELECT timestamp, id, price, CASE
    WHEN is_spike THEN 'spike'
    WHEN row_number() OVER (PARTITION BY id, timestamp, is_spike ORDER BY price DESC) > 1 THEN 'repeat'
    ELSE 'kept'
END
FROM rated
"""

TICK_TABLE_COMPACTION = f"""
SELECT time::DATE AS tick_date, id, count(*) AS tick_count, count(price) AS priced_count,
    min(time) AS first_time, max(time) AS last_time
FROM (SELECT *, {parse_timestamp_sql("timestamp")} AS time FROM ticks) GROUP BY ALL
"""

TICK_RETENTION = f"""
WITH {READABLE_CTE}
SELECT timestamp, id, symbol, price, 1::BIGINT AS stands_for FROM readable WHERE timestamp >= '2025-03-05'
UNION ALL
SELECT timestamp, id, symbol, price, count(*) OVER coin_hour FROM readable WHERE timestamp < '2025-03-05'
WINDOW coin_hour AS (PARTITION BY id, date_trunc('hour', timestamp))
QUALIFY row_number() OVER (coin_hour ORDER BY {_LATEST_FIRST_ORDER}) = 1
"""

TICK_BACKLOG_MERGE = f"""
WITH {READABLE_CTE}, {MESSAGES_CTES}, {readable("sent", "arrived")},
stored AS (SELECT id, timestamp, max(price) AS price FROM readable WHERE id IS NOT NULL GROUP BY ALL),
incoming AS (
    SELECT id, timestamp, last(price ORDER BY broker_time, price NULLS FIRST) AS price
    FROM arrived WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, timestamp, coalesce(incoming.price, stored.price) AS price,
    CASE
        WHEN stored.id IS NULL THEN 'inserted'
        WHEN incoming.price IS NOT NULL AND incoming.price IS DISTINCT FROM stored.price THEN 'updated'
        ELSE 'kept'
    END AS action
FROM stored FULL JOIN incoming USING (id, timestamp)
"""

LATE_TICK_RESTATEMENT = f"""
WITH {POINTS_CTES}, {MESSAGES_CTES}, {readable("sent", "arrived")},
all_points AS (
    SELECT id, timestamp, max(price) AS price
    FROM (FROM points UNION ALL BY NAME FROM arrived) WHERE {IS_PRICED} GROUP BY ALL
),
{measured("points", name="earlier", ties="")},
{measured("all_points", name="later", ties="")}
SELECT id, timestamp, if(earlier.id IS NULL, 'new', 'restated') AS status,
    later.price, later.change_1min, later.change_5min
FROM later LEFT JOIN earlier USING (id, timestamp)
WHERE later.price IS DISTINCT FROM earlier.price
    OR later.change_1min IS DISTINCT FROM earlier.change_1min
    OR later.change_5min IS DISTINCT FROM earlier.change_5min
"""
