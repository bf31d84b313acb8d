"""Single-pass approximate aggregations using mergeable sketches, whose size does not grow with the tick count."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.time import (
    HOUR,
    MINUTE,
    floor_micros,
    floor_time,
    micros,
    shift_time,
)
from tickloom.market.ticks import POINT_BLOCK, filter_identified_ticks, get_price_points
from tickloom.operators.series import with_time_frames

MOVE_PERCENTILES = (1, 5, 50, 95, 99)

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

_MERGE_BUCKETS = 1_024


def estimate_move_quantiles(
    ticks: DataFrame,
    percentiles: Sequence[int] = MOVE_PERCENTILES,
    max_gap: timedelta = MINUTE,
) -> DataFrame:
    """Estimate market-wide hourly quantiles of the percent change between consecutive points up to ``max_gap`` apart."""

    def with_percent_change(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_within_gap = F.lag("timestamp").over(window) >= shift_time(
            "timestamp", -max_gap
        )
        previous_price = F.lag("price").over(window)
        return df.withColumn(
            "move",
            F.when(
                is_within_gap, (F.col("price") - previous_price) / previous_price * 100
            ),
        )

    width = max(POINT_BLOCK, max_gap)
    points = with_time_frames(
        get_price_points(ticks),
        ["id"],
        "timestamp",
        with_percent_change,
        reach=[-max_gap],
        width=width,
        row_count=ticks.count(),
    )
    quantiles = F.percentile_approx(
        "move", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    hourly_quantiles = (
        points.where(F.col("move").isNotNull())
        .groupBy(floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("move_count"), quantiles.alias("move"))
        .withColumn("percent", F.lit(list(percentiles)))
    )
    exploded = hourly_quantiles.select(
        "hour_start", "move_count", F.inline(F.arrays_zip("percent", "move"))
    )
    return exploded.select("hour_start", "percent", "move_count", "move")


def estimate_active_coins(ticks: DataFrame, window_hours: int = 24) -> DataFrame:
    """Count ticks and estimate distinct coins and provider quotes over the trailing ``window_hours``.

    Returns one row per hour that has ticks.
    """
    quote_hash = F.when(
        F.col("last_updated").isNotNull(), F.xxhash64("id", "last_updated")
    )
    hourly_sketches = (
        filter_identified_ticks(ticks)
        .groupBy(floor_micros(F.unix_micros("timestamp"), HOUR).alias("hour"))
        .agg(
            F.count("*").alias("ticks"),
            F.hll_sketch_agg(F.xxhash64("id"), _HLL_PRECISION_BITS).alias("coins"),
            F.hll_sketch_agg(quote_hash, _HLL_PRECISION_BITS).alias("quotes"),
        )
    )
    windows = (
        hourly_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_hours - 1)))
        )
        .groupBy(
            F.timestamp_micros(F.col("hour") + F.col("age") * micros(HOUR)).alias(
                "hour_start"
            )
        )
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.hll_sketch_estimate(F.hll_union_agg("coins")).alias("coin_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("quotes")).alias("quote_estimate"),
            F.min("age").alias("age"),
        )
    )
    return windows.where(F.col("age") == 0).drop("age")


def find_heavy_hitter_coins(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every coin with more than ``share`` of the identified ticks, and none with less than ``share / 2``."""
    # The frequent-items sketch error is below 4 / max_tracked of the row count, which here equals share / 8.
    max_tracked = F.lit(int(32 / share))
    top_k = F.lit(int(2 / share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("id"), max_tracked)

    # Merge in two stages so that no single task receives a sketch from every input partition.
    bucketed_ticks = ticks.where(F.col("id").isNotNull()).withColumn(
        "merger", F.spark_partition_id() % _MERGE_BUCKETS
    )
    partial_sketches = bucketed_ticks.groupBy("merger").agg(
        sketch.alias("sketch"), F.count("*").alias("ticks")
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_items = F.call_function("approx_top_k_estimate", merged_sketch, top_k)

    # Group by a constant: without a grouping key, empty partitions produce untyped merged sketches and Spark fails.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        top_items.alias("top"), F.sum("ticks").alias("total_ticks")
    )
    coins = summary.select(F.inline("top").alias("id", "tick_estimate"), "total_ticks")
    return coins.where(F.col("tick_estimate") >= 0.75 * share * F.col("total_ticks"))
