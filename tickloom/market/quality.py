"""Data quality checks for the tick table: duplicates, gaps, stale quotes and price spikes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import prevent_inlining
from tickloom.functions.numbers import sum_columns, sorted_median
from tickloom.functions.time import DAY, floor_time, parse_time, utc_date
from tickloom.market.ticks import (
    LOOKBACK,
    POLL_INTERVAL,
    TICK_ORDER,
    filter_identified_ticks,
    build_point_history,
    with_typed_time,
)
from tickloom.operators.series import Series


def profile_daily_quality(ticks: DataFrame) -> DataFrame:
    """Count each type of defect per UTC date. Ticks without a parseable timestamp are counted under a null date."""
    price = F.col("price")
    has_range = F.col("low_24h").isNotNull() & F.col("high_24h").isNotNull()

    def count_ticks_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    distinct_rows = with_typed_time(ticks.groupBy(*ticks.columns).count())
    return distinct_rows.groupBy(utc_date("timestamp").alias("tick_date")).agg(
        F.sum("count").alias("tick_count"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        count_ticks_where(F.col("id").isNull()).alias("null_ids"),
        count_ticks_where(price.isNull()).alias("null_prices"),
        count_ticks_where(price <= 0).alias("nonpositive_prices"),
        count_ticks_where(F.coalesce("market_cap", F.lit(0)) <= 0).alias(
            "missing_caps"
        ),
        count_ticks_where(
            has_range & ~price.between(F.col("low_24h"), F.col("high_24h"))
        ).alias("outside_range"),
    )


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the last tick per coin and timestamp, adding the number of ``copies`` and a flag for conflicting prices."""
    order_by = [
        *TICK_ORDER[1:],
        *(name for name in ticks.columns if name not in (*TICK_ORDER, "id")),
    ]
    deduplicated = (
        filter_identified_ticks(ticks)
        .groupBy("timestamp", "id")
        .agg(
            F.max(F.struct(*order_by)).alias("last"),
            F.count("*").alias("copies"),
            (~F.min("price").eqNullSafe(F.max("price"))).alias("price_conflict"),
        )
    )
    return deduplicated.select("*", "last.*").select(
        *ticks.columns, "copies", "price_conflict"
    )


def detect_gaps(
    ticks: DataFrame, poll_interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Find gaps of at least two poll intervals between a coin's consecutive ticks, measured in whole seconds."""
    min_gap = 2 * poll_interval

    # A gap cannot fit inside a bucket of width min_gap, so only each bucket's first and last ticks are needed.
    epoch_seconds = F.unix_seconds("timestamp")
    buckets = (
        filter_identified_ticks(ticks)
        .groupBy("id", floor_time("timestamp", min_gap).alias("bucket"))
        .agg(F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last"))
    )
    lagged = Series.by_time(buckets, ["id"], ["bucket"], DAY).with_neighbours(
        lambda df, window: df.withColumn("previous", F.lag("last").over(window)),
        before=1,
    )
    gap_seconds = F.col("first") - F.col("previous")
    return lagged.where(gap_seconds >= min_gap.total_seconds()).select(
        "id",
        F.timestamp_seconds("previous").alias("gap_start"),
        F.timestamp_seconds("first").alias("gap_end"),
        gap_seconds.alias("gap_seconds"),
        (F.floor(gap_seconds / poll_interval.total_seconds()) - 1).alias(
            "missed_polls"
        ),
    )


def detect_stale_quotes(
    ticks: DataFrame, max_age: timedelta = LOOKBACK, min_polls: int = 3
) -> DataFrame:
    """Find quotes polled at ``min_polls`` or more distinct times that were older than ``max_age`` when last seen."""
    updated_at = prevent_inlining(parse_time(F.col("last_updated"))).alias("updated_at")
    observations = (
        filter_identified_ticks(ticks)
        .select("id", updated_at, "timestamp")
        .dropna()
        .distinct()
    )
    quotes = observations.groupBy("id", "updated_at").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count("*").alias("poll_count"),
    )
    quotes_with_age = quotes.withColumn(
        "age_seconds", F.unix_seconds("last_seen") - F.unix_seconds("updated_at")
    )
    return quotes_with_age.where(
        (F.col("poll_count") >= min_polls)
        & (F.col("age_seconds") > max_age.total_seconds())
    )


@dataclass(frozen=True)
class SpikeRule:
    """Flags prices that deviate too far from a centred rolling median with ``side_points`` prices on either side."""

    side_points: int = 5
    min_points: int = 5
    usual_ratios: tuple[float, float] = (0.8, 1.2)

    @property
    def is_spike(self) -> Column:
        """A predicate on the output of ``rate``: true for spikes, false or null otherwise."""
        return ~F.col("ratio").between(*self.usual_ratios)

    def rate(self, series: Series) -> DataFrame:
        """Add the ``local_median`` and the price's ``ratio`` to it for candidate spikes; both are null elsewhere."""
        (min_ratio, max_ratio), price = self.usual_ratios, F.col("price")

        def with_median(df: DataFrame, window: WindowSpec) -> DataFrame:
            offsets = range(-self.side_points, self.side_points + 1)
            window_prices = {
                f"near_{index}": F.lead(price, offset).over(window)
                for index, offset in enumerate(offsets)
            }
            count = sum_columns(
                F.col(name).isNotNull().cast("int") for name in window_prices
            )
            median = sorted_median(
                F.sort_array(F.array(*window_prices), asc=False), count
            )

            # A price within tolerance of all its neighbours is also within tolerance of their median,
            # so few windows need sorting.
            ratio_to_min = F.try_divide(price, F.least(*window_prices))
            ratio_to_max = F.try_divide(price, F.greatest(*window_prices))
            is_candidate = (ratio_to_min > max_ratio) | (ratio_to_max < min_ratio)
            local_median = F.when(
                is_candidate & (count >= self.min_points), median
            ).alias("local_median")
            return df.withColumns(window_prices).select(*df.columns, local_median)

        points = series.with_neighbours(
            with_median, before=self.side_points, after=self.side_points
        )
        return points.withColumn("ratio", F.try_divide(price, "local_median"))


def detect_price_spikes(ticks: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Return the price points that ``rule`` flags as spikes."""
    return rule.rate(build_point_history(ticks)).where(rule.is_spike)
