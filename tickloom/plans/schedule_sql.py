"""DuckDB reference SQL for the queries in ``schedule``."""

from tickloom.plans.shared_sql import (
    METRICS,
    READABLE_CTE,
    boards,
    measured,
    to_utc_sql,
)

_IN_LOOKBACK = "timestamp BETWEEN started_at - INTERVAL 7 MINUTE AND started_at"

_CYCLES_CTES = f"""{READABLE_CTE},
cycles AS (
    SELECT cycle_id, {to_utc_sql("started_at")} AS started_at, row_number() OVER (ORDER BY started_at, cycle_id) AS turn
    FROM cycle_runs
),
seen AS (SELECT cycles.*, timestamp, id, symbol, price FROM cycles JOIN readable ON {_IN_LOOKBACK}),
{measured(within="cycle_id,")},
{boards(within="cycle_id,")}"""

SCHEDULED_CYCLES = f"""
WITH {_CYCLES_CTES}
SELECT cycle_id, timestamp, id, symbol, price, {METRICS} FROM measured
"""

METRICS_UPSERT = f"""
WITH {_CYCLES_CTES}
SELECT cycle_id, timestamp, id, symbol, price, {METRICS}
FROM measured QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY turn, seq DESC) = 1
"""

CYCLE_WINDOW_COUNTS = f"""
WITH {_CYCLES_CTES}
SELECT cycle_id, cycles.started_at, count(seq) AS tick_count, count(*) FILTER (seq = 1) AS coin_count,
    count(*) FILTER (seq = 11) AS warm_coin_count, count(seq) = 0 AS skipped
FROM cycles LEFT JOIN measured USING (cycle_id) GROUP BY ALL
"""

CYCLE_COVERAGE_AUDIT = f"""
WITH {_CYCLES_CTES},
viewed AS (SELECT timestamp, (SELECT count(*) FROM cycles WHERE {_IN_LOOKBACK}) AS views FROM readable)
SELECT date_trunc('hour', timestamp) AS hour_start, count(*) FILTER (views = 0) AS missed_ticks,
    count(*) FILTER (views = 1) AS once_ticks, count(*) FILTER (views > 1) AS repeated_ticks,
    sum(greatest(views - 1, 0))::BIGINT AS surplus_rows
FROM viewed GROUP BY ALL
"""

CYCLE_WARMUP_AUDIT = f"""
WITH {_CYCLES_CTES},
history AS (SELECT id, timestamp, row_number() OVER (PARTITION BY id ORDER BY timestamp) AS place FROM readable),
served AS (
    SELECT cycle_id, row_number() OVER coin <= 10 AND place > 10 AS is_blank, lead(place) OVER coin IS NULL AS is_last
    FROM cycles JOIN history ON {_IN_LOOKBACK} WINDOW coin AS (PARTITION BY cycle_id, id ORDER BY place)
)
SELECT cycle_id, started_at, count(is_blank) AS row_count, count(*) FILTER (is_blank) AS blank_rows,
    count(*) FILTER (is_last) AS coin_count, count(*) FILTER (is_blank AND is_last) AS unranked_coins
FROM cycles LEFT JOIN served USING (cycle_id) GROUP BY ALL
"""

LOOKBACK_TUNING = f"""
WITH {_CYCLES_CTES},
trials AS (SELECT unnest([5, 6, 7, 8, 10, 15]) AS lookback_minutes, * FROM cycles),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS tick, * FROM readable),
appended AS (
    SELECT *, row_number() OVER (PARTITION BY lookback_minutes, cycle_id, id) AS seq
    FROM trials JOIN numbered ON timestamp BETWEEN started_at - to_minutes(lookback_minutes) AND started_at
)
SELECT lookback_minutes, count(*) AS appended_rows,
    (SELECT count(*) FROM readable) - count(DISTINCT tick) AS missed_ticks,
    count(*) - count(DISTINCT tick) AS surplus_rows, count(*) FILTER (seq = 11) AS warm_coin_count
FROM appended GROUP BY lookback_minutes
"""

LEADERBOARD_HISTORY = f"""
WITH {_CYCLES_CTES},
sources AS (
    SELECT cycle_id, max(turn) FILTER (turn IN (SELECT turn FROM seen)) OVER (ORDER BY turn) AS source_turn FROM cycles
)
SELECT sources.cycle_id, board, rank, id, symbol, boards.cycle_id AS source_cycle_id
FROM sources JOIN boards ON boards.turn = source_turn
"""

BOARD_TENURE = f"""
WITH {_CYCLES_CTES},
stays AS (SELECT *, turn - row_number() OVER (PARTITION BY board, id ORDER BY turn) AS streak FROM boards),
streaks AS (SELECT board, id, count(*) AS length, min(rank) AS rank FROM stays GROUP BY board, id, streak)
SELECT board, id, sum(length)::BIGINT AS cycle_count, min(rank) AS best_rank, max(length) AS longest_streak
FROM streaks GROUP BY ALL
"""

BOARD_FOLLOW_THROUGH = f"""
WITH {_CYCLES_CTES}
SELECT cycle_id, board, rank, boards.id, boards.price AS entry_price,
    last(later.price ORDER BY later.timestamp, later.price) AS exit_price, exit_price / nullif(entry_price, 0) AS growth
FROM boards LEFT JOIN (FROM readable WHERE price > 0 AND NOT isnan(price)) AS later
    ON later.id IS NOT DISTINCT FROM boards.id
    AND later.timestamp > started_at AND later.timestamp <= started_at + INTERVAL 6 MINUTE
GROUP BY cycle_id, board, rank, boards.id, boards.price
"""
