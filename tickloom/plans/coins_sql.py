"""DuckDB reference SQL for the queries in ``coins``."""

from tickloom.plans.shared_sql import CLOSES_CTES, POINTS_CTES, RETURNS_CTES, change

OHLC_CANDLES = f"""
WITH {POINTS_CTES}
SELECT id, width_minutes, time_bucket(to_minutes(width_minutes), timestamp) AS bucket_start,
    arg_min(price, timestamp) AS open, max(price) AS high, min(price) AS low, arg_max(price, timestamp) AS close,
    count(*) AS point_count
FROM (SELECT *, unnest([1, 5, 60, 1440]) AS width_minutes FROM points) GROUP BY ALL
"""

TIMED_PRICE_CHANGES = f"""
WITH {POINTS_CTES},
targets AS (
    SELECT *, timestamp - to_seconds(horizon) AS target FROM (SELECT *, unnest([60, 300, 86400]) AS horizon FROM points)
),
changes AS (
    SELECT targets.*,
        if(base.timestamp >= target - INTERVAL 60 SECOND, {change("targets.price", "base.price")}, NULL) AS change
    FROM targets ASOF LEFT JOIN points AS base ON base.id = targets.id AND base.timestamp <= target
)
SELECT id, timestamp, price, max(change) FILTER (horizon = 60) AS change_1min,
    max(change) FILTER (horizon = 300) AS change_5min, max(change) FILTER (horizon = 86400) AS change_24h
FROM changes GROUP BY ALL
"""

RESAMPLED_PRICES = f"""
WITH {POINTS_CTES},
grid AS (
    SELECT DISTINCT id, time_bucket(INTERVAL 30 SECOND, timestamp) + to_seconds(30 * unnest(range(16))) AS grid_time
    FROM points
)
SELECT grid.id, grid_time, price, timestamp AS source_time
FROM grid ASOF JOIN points ON points.id = grid.id AND timestamp <= grid_time
WHERE grid_time <= timestamp + INTERVAL 420 SECOND
"""

TIME_WEIGHTED_PRICE = f"""
WITH {POINTS_CTES},
spans AS (
    SELECT *, least(lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp), timestamp + INTERVAL 420 SECOND) AS until
    FROM points
),
parts AS (
    SELECT *, epoch(least(until, hour_start + INTERVAL 1 HOUR) - greatest(timestamp, hour_start)) AS seconds
    FROM (SELECT *, date_trunc('hour', timestamp) + to_hours(unnest([0, 1])) AS hour_start FROM spans)
)
SELECT id, hour_start, sum(seconds) AS covered_seconds, sum(price * seconds) / covered_seconds AS average_price
FROM parts WHERE seconds > 0 GROUP BY id, hour_start
"""

ROLLING_DAY_RANGE = f"""
WITH {POINTS_CTES}
SELECT id, timestamp, price, max(price) OVER whole AS rolling_high, min(price) OVER whole AS rolling_low,
    count(*) OVER whole AS point_count,
    coalesce(price > max(price) OVER earlier, false) AS new_high,
    coalesce(price < min(price) OVER earlier, false) AS new_low
FROM points
WINDOW whole AS (PARTITION BY id ORDER BY timestamp RANGE INTERVAL 24 HOUR PRECEDING),
    earlier AS (PARTITION BY id ORDER BY timestamp RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE CURRENT ROW)
"""

EXPONENTIAL_AVERAGE = f"""
WITH RECURSIVE {POINTS_CTES},
placed AS MATERIALIZED (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY timestamp, price) AS seq, timestamp, price FROM priced
),
smoothed AS (
    SELECT *, price AS true_ema FROM placed WHERE seq = 1
    UNION ALL
    SELECT placed.*, 0.5 * placed.price + 0.5 * true_ema
    FROM smoothed JOIN placed ON placed.id = smoothed.id AND placed.seq = smoothed.seq + 1
)
SELECT *, avg(price) OVER (PARTITION BY id ORDER BY seq ROWS 2 PRECEDING) AS plain_mean FROM smoothed
"""

MACD_TREND = f"""
WITH RECURSIVE {CLOSES_CTES},
smoothed AS (
    SELECT *, close AS fast_ema, close AS slow_ema, 0::DOUBLE AS trigger_line FROM closes WHERE seq = 1
    UNION ALL
    SELECT closes.*,
        2 / 13 * closes.close + 11 / 13 * fast_ema AS fast,
        2 / 27 * closes.close + 25 / 27 * slow_ema AS slow,
        0.2 * (fast - slow) + 0.8 * trigger_line
    FROM smoothed JOIN closes ON closes.id = smoothed.id AND closes.seq = smoothed.seq + 1
)
SELECT id, minute_start, close, fast_ema, slow_ema,
    if(abs(fast_ema - slow_ema) < close * 1e-8, 0, fast_ema - slow_ema) AS macd,
    if(abs(trigger_line) < close * 1e-8, 0, trigger_line) AS signal
FROM smoothed
"""

RELATIVE_STRENGTH = f"""
WITH RECURSIVE {CLOSES_CTES},
moves AS MATERIALIZED (
    SELECT *, close - lag(close) OVER (PARTITION BY id ORDER BY seq) AS move,
        greatest(move, 0) AS gain, greatest(-move, 0) AS loss
    FROM closes
),
smoothed AS (
    SELECT id, max(seq) AS seq, avg(gain) AS gains, avg(loss) AS losses
    FROM moves WHERE seq BETWEEN 2 AND 15 GROUP BY id HAVING count(*) = 14
    UNION ALL
    SELECT moves.id, moves.seq, (13 * gains + gain) / 14, (13 * losses + loss) / 14
    FROM smoothed JOIN moves ON moves.id = smoothed.id AND moves.seq = smoothed.seq + 1
)
SELECT id, minute_start, close, if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi
FROM smoothed JOIN moves USING (id, seq)
"""

BAND_BREAKOUTS = f"""
WITH {CLOSES_CTES},
banded AS (
    SELECT *, list(close) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS band
    FROM closes QUALIFY seq > 20 AND list_min(band) < list_max(band)
)
SELECT id, minute_start, close, list_avg(band) AS band_mean, list_stddev_samp(band) AS band_deviation,
    (close - band_mean) / band_deviation AS z_score, if(z_score > 0, 'upper', 'lower') AS side
FROM banded WHERE abs(z_score) > 2
"""

AVERAGE_CROSSOVERS = f"""
WITH {POINTS_CTES},
sided AS (
    SELECT *, avg(price) OVER (coin ROWS 4 PRECEDING) AS sma, avg(price) OVER (coin ROWS 2 PRECEDING) AS ema,
        CASE WHEN ema - sma > sma * 1e-9 THEN 'up' WHEN sma - ema > sma * 1e-9 THEN 'down' END AS direction
    FROM points WINDOW coin AS (PARTITION BY id ORDER BY timestamp)
    QUALIFY row_number() OVER coin >= 5 AND direction IS NOT NULL
)
SELECT id, timestamp, direction, price, sma, ema
FROM sided QUALIFY direction <> lag(direction) OVER (PARTITION BY id ORDER BY timestamp)
"""

CROSSOVER_BACKTEST = f"""
WITH {CLOSES_CTES},
rules AS (SELECT *, unnest([3, 5, 20]) AS fast, unnest([5, 20, 60]) AS slow FROM closes),
positions AS (
    SELECT *, lead(close, 1, close) OVER rule AS exit,
        seq >= slow AND avg(close) OVER (rule ROWS fast - 1 PRECEDING)
            > avg(close) OVER (rule ROWS slow - 1 PRECEDING) * (1 + 1e-9) AS is_long
    FROM rules WINDOW rule AS (PARTITION BY id, fast ORDER BY seq)
),
runs AS (
    SELECT *, seq - row_number() OVER (PARTITION BY id, fast ORDER BY seq) AS run FROM positions WHERE is_long
),
trades AS (SELECT id, fast, ln(arg_max(exit, seq) / arg_min(close, seq)) AS gain FROM runs GROUP BY id, fast, run),
holdings AS (SELECT id, fast, slow, ln(arg_max(close, seq) / arg_min(close, seq)) AS held FROM rules GROUP BY ALL)
SELECT id, fast, slow, count(gain) AS trade_count,
    if(abs(sum(gain)) >= 1e-9, sum(gain), 0) AS strategy_return, if(abs(held) >= 1e-9, held, 0) AS hold_return
FROM holdings LEFT JOIN trades USING (id, fast) GROUP BY id, fast, slow, held
"""

PRICE_SWINGS = f"""
WITH RECURSIVE {POINTS_CTES},
placed AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp) AS seq FROM points),
walk AS (
    SELECT id, seq, false AS turned, true AS rising, timestamp AS extreme_at, price AS extreme FROM placed WHERE seq = 1
    UNION ALL
    SELECT placed.id, placed.seq,
        if(rising, price < extreme * 0.99::DOUBLE, price > extreme * 1.01::DOUBLE) AS turns,
        rising <> turns,
        if(turns OR if(rising, price > extreme, price < extreme), timestamp, extreme_at),
        if(turns OR if(rising, price > extreme, price < extreme), price, extreme)
    FROM walk JOIN placed ON placed.id = walk.id AND placed.seq = walk.seq + 1
)
SELECT turn.id, row_number() OVER (PARTITION BY turn.id ORDER BY turn.seq) AS swing_no,
    if(before.rising, 'peak', 'trough') AS kind, before.extreme_at AS timestamp, before.extreme AS price,
    turn.extreme_at AS confirmed_at
FROM walk AS turn JOIN walk AS before ON before.id = turn.id AND before.seq = turn.seq - 1 WHERE turn.turned
"""

REALIZED_VOLATILITY = f"""
WITH {RETURNS_CTES}
SELECT id, date_trunc('hour', minute_start) AS hour_start, count(*) AS return_count,
    sqrt(sum(ret * ret)) AS realized_volatility, sqrt(sum(least(ret, 0) ** 2)) AS downside_volatility,
    max(abs(ret)) AS largest_move
FROM returns GROUP BY ALL
"""

MAX_DRAWDOWN = f"""
WITH {POINTS_CTES},
falls AS (
    SELECT *, max(price) OVER (PARTITION BY id ORDER BY timestamp) AS peak_price, 1 - price / peak_price AS drawdown
    FROM points
),
troughs AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY id ORDER BY drawdown DESC, timestamp) = 1)
SELECT id, drawdown, min(points.timestamp) FILTER (points.price = peak_price) AS peak_time, peak_price,
    troughs.timestamp AS trough_time, troughs.price AS trough_price,
    min(points.timestamp) FILTER (drawdown > 0 AND points.timestamp > troughs.timestamp AND points.price >= peak_price)
        AS recovered_at
FROM troughs JOIN points USING (id) GROUP BY id, drawdown, peak_price, trough_time, trough_price
"""
