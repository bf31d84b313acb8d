"""Time-based price transformations: OHLC candles, resampling, horizon changes, rolling ranges and downsampling.

Each function eagerly counts its input ticks to size its partitions. Materialize them first if they are expensive.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import percent_change
from tickloom.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_micros,
    floor_time,
    micros,
    shift_time,
)
from tickloom.market.ticks import LOOKBACK, POINT_BLOCK, POLL_INTERVAL, get_price_points
from tickloom.operators.series import with_time_frames
from tickloom.operators.tasks import repartition_by_row_count
from tickloom.operators.walks import flat_map_sorted_groups

CANDLE_WIDTHS = (MINUTE, 5 * MINUTE, HOUR, DAY)
HORIZONS = MappingProxyType(
    {"change_1min": MINUTE, "change_5min": 5 * MINUTE, "change_24h": DAY}
)


def candles(ticks: DataFrame, widths: Sequence[timedelta] = CANDLE_WIDTHS) -> DataFrame:
    """Compute OHLC candles per coin for each width (in whole minutes), with buckets aligned to UTC midnight.

    Points are shuffled once, into time blocks that no candle crosses. Within each block they are aggregated into
    one-minute candles, which are then rolled up to the requested widths.
    """
    block = floor_time(
        "timestamp", math.lcm(*(width // MINUTE for width in widths)) * MINUTE
    )
    price = F.col("price")
    points = (
        get_price_points(ticks).withColumn("block", block).repartition("id", "block")
    )
    points = repartition_by_row_count(points, ["id", "block"], ticks.count())
    point_candles = points.withColumns(
        {
            "open": price,
            "high": price,
            "low": price,
            "close": price,
            "point_count": F.lit(1),
        }
    )
    minute_candles = _roll_up_candles(
        point_candles, "timestamp", floor_time("timestamp", MINUTE).alias("minute")
    )
    buckets = [
        F.struct(
            F.lit(width // MINUTE).alias("width_minutes"),
            floor_time("minute", width).alias("bucket_start"),
        )
        for width in widths
    ]
    bucketed_candles = minute_candles.select("*", F.inline(F.array(*buckets)))
    return _roll_up_candles(
        bucketed_candles, "minute", "width_minutes", "bucket_start"
    ).drop("block")


def _roll_up_candles(
    source_candles: DataFrame, time_col: str, *bucket_cols: Column | str
) -> DataFrame:
    """Aggregate finer-grained candles, whose start time is ``time_col``, into one candle per coin and bucket."""
    return source_candles.groupBy("id", "block", *bucket_cols).agg(
        F.min_by("open", time_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", time_col).alias("close"),
        F.sum("point_count").alias("point_count"),
    )


def compute_horizon_changes(
    ticks: DataFrame,
    horizons: Mapping[str, timedelta] = HORIZONS,
    tolerance: timedelta = MINUTE,
) -> DataFrame:
    """Compute each point's percent change from the price as of one horizon earlier.

    The change is null if that base price was already more than ``tolerance`` old at the time.
    """

    def add_base_prices(df: DataFrame, window: WindowSpec) -> DataFrame:
        base_prices = {}
        for name, horizon in horizons.items():
            as_of_window = window.rangeBetween(
                Window.unboundedPreceding, -micros(horizon)
            )
            is_fresh = F.last("timestamp").over(as_of_window) >= shift_time(
                "timestamp", -horizon - tolerance
            )
            base_prices[name] = F.when(is_fresh, F.last("price").over(as_of_window))
        return df.withColumns(base_prices)

    offsets = [
        offset
        for horizon in horizons.values()
        for offset in (-horizon - tolerance, -horizon)
    ]
    points = get_price_points(ticks)
    width = max(POINT_BLOCK, tolerance)
    with_base_prices = with_time_frames(
        points,
        ["id"],
        "timestamp",
        add_base_prices,
        reach=offsets,
        width=width,
        row_count=ticks.count(),
    )
    return with_base_prices.withColumns(
        {name: percent_change(F.col("price"), F.col(name)) for name in horizons}
    )


def resample_prices(
    ticks: DataFrame, step: timedelta = POLL_INTERVAL, max_age: timedelta = LOOKBACK
) -> DataFrame:
    """Resample each coin's price at every multiple of ``step``, forward-filling for at most ``max_age``."""
    start = F.unix_micros("timestamp")
    step_micros = micros(step)
    grid_start = floor_micros(start + (step_micros - 1), step)
    grid_end = F.least(F.unix_micros("next_time") - 1, start + micros(max_age))
    grid = F.explode(
        F.when(
            grid_start <= grid_end, F.sequence(grid_start, grid_end, F.lit(step_micros))
        )
    )
    return (
        _points_with_next_time(ticks, max_age)
        .select(
            "id",
            grid.alias("grid_time"),
            "price",
            F.col("timestamp").alias("source_time"),
        )
        .withColumn("grid_time", F.timestamp_micros("grid_time"))
    )


def compute_time_weighted_averages(
    ticks: DataFrame, max_age: timedelta = LOOKBACK
) -> DataFrame:
    """Compute the hourly TWAP per coin, weighting each price by the time until the next, capped at ``max_age``."""
    start = F.unix_micros("timestamp")
    hour = F.col("hour")
    end = F.least(F.unix_micros("next_time"), start + micros(max_age))
    hours = F.explode(
        F.sequence(floor_micros(start, HOUR), end - 1, F.lit(micros(HOUR)))
    )
    duration = F.least(end, hour + micros(HOUR)) - F.greatest(start, hour)
    return (
        _points_with_next_time(ticks, max_age)
        .withColumn("hour", hours)
        .groupBy("id", F.timestamp_micros(hour).alias("hour_start"))
        .agg(
            (F.sum(duration) / micros(SECOND)).alias("covered_seconds"),
            (F.sum(F.col("price") * duration) / F.sum(duration)).alias("average_price"),
        )
    )


def _points_with_next_time(ticks: DataFrame, lookahead: timedelta) -> DataFrame:
    """Return each point with its coin's next timestamp, which may be null if the gap exceeds ``lookahead``."""

    def add_next_time(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("next_time", F.lead("timestamp").over(window))

    points = get_price_points(ticks)
    width = max(POINT_BLOCK, lookahead)
    return with_time_frames(
        points,
        ["id"],
        "timestamp",
        add_next_time,
        reach=[lookahead],
        width=width,
        row_count=ticks.count(),
    )


def compute_rolling_range(ticks: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the high, low and point count over the trailing ``hours`` for each point, and flag new highs and lows.

    A sliding window would scan a day of points for every row. Instead, the frame is split into the end of its first
    clock hour, the full hours in between, and the start of the current hour. Each (coin, hour) partition receives the
    points from ``hours`` earlier and one pre-aggregated row per intervening hour. Two running aggregates over these
    rows, one in each direction, then cover the whole frame.
    """
    points = get_price_points(ticks)
    price = F.col("price")
    time_micros = F.unix_micros("timestamp")
    point_stats = [price.alias("high"), price.alias("low"), F.lit(1).alias("points")]
    current_points = points.select(
        "id", time_micros.alias("moment"), *point_stats, F.lit("own").alias("role")
    )
    expiring_points = points.select(
        "id", time_micros + hours * micros(HOUR), *point_stats, F.lit("leaving")
    )
    hourly_stats = points.groupBy(
        "id", floor_micros(time_micros, HOUR).alias("hour")
    ).agg(
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.count("*").alias("points"),
    )

    # Place each hourly aggregate at the last microsecond of its target hour so it stays in the frame for that hour.
    hour_end_offsets = F.lit(
        [micros((hours_ahead + 1) * HOUR) - 1 for hours_ahead in range(1, hours)]
    ).cast("array<bigint>")
    replicated = hourly_stats.withColumn("offset", F.explode(hour_end_offsets))
    full_hours = replicated.select(
        "id", F.col("hour") + F.col("offset"), "high", "low", "points", F.lit("leaving")
    )

    combined = (
        current_points.union(expiring_points)
        .union(full_hours)
        .withColumn("hour", floor_micros(F.col("moment"), HOUR))
    )
    combined = repartition_by_row_count(combined, ["id", "hour"], 2 * ticks.count())
    hour_window = Window.partitionBy("id", "hour")
    frames = {
        "own": hour_window.orderBy("moment").rowsBetween(Window.unboundedPreceding, -1),
        "leaving": hour_window.orderBy(F.desc("moment")).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }

    def aggregate_frames(agg_fn, column: str) -> list:
        return [
            agg_fn(F.when(F.col("role") == role, F.col(column))).over(frame)
            for role, frame in frames.items()
        ]

    with_prior_stats = combined.select(
        "id",
        "role",
        F.timestamp_micros("moment").alias("timestamp"),
        F.col("high").alias("price"),
        F.greatest(*aggregate_frames(F.max, "high")).alias("earlier_high"),
        F.least(*aggregate_frames(F.min, "low")).alias("earlier_low"),
        sum(
            F.coalesce(subtotal, F.lit(0))
            for subtotal in aggregate_frames(F.sum, "points")
        ).alias("earlier_points"),
    )
    has_prior_points = F.col("earlier_points") > 0
    return with_prior_stats.where(F.col("role") == "own").select(
        "id",
        "timestamp",
        "price",
        F.greatest(price, "earlier_high").alias("rolling_high"),
        F.least(price, "earlier_low").alias("rolling_low"),
        (F.col("earlier_points") + 1).alias("point_count"),
        (has_prior_points & (price > F.col("earlier_high"))).alias("new_high"),
        (has_prior_points & (price < F.col("earlier_low"))).alias("new_low"),
    )


def downsample_prices(ticks: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Downsample prices per coin and day, keeping the relative linear interpolation error within ``tolerance``.

    A new segment starts whenever the price leaves a band around the current segment's first price, and only segment
    endpoints are kept. The interpolated line and the points it replaces both stay inside the band.
    """
    half_band = 0.4 * tolerance

    def iter_segment_endpoints(
        points: Iterator[tuple[int, float]],
    ) -> Iterator[tuple[int, float]]:
        anchor = previous = next(points)
        yield anchor
        for point in points:
            if abs(point[1] - anchor[1]) > half_band * anchor[1]:
                if previous is not anchor:
                    yield previous
                yield (anchor := point)
            previous = point
        if previous is not anchor:
            yield previous

    time_micros = F.unix_micros("timestamp")
    points = get_price_points(ticks).withColumns(
        {"day": floor_micros(time_micros, DAY), "moment": time_micros}
    )
    output_schema = "moment bigint, price double"
    endpoints = flat_map_sorted_groups(
        points,
        ["id", "day"],
        ["moment", "price"],
        iter_segment_endpoints,
        output_schema,
        ticks.count(),
    )
    return endpoints.select(
        "id", F.timestamp_micros("moment").alias("timestamp"), "price"
    )
