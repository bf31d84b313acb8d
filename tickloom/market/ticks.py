"""Base views of the tick table, shared by all analytics.

Ticks are stored without validation and may be duplicated, conflict, or lack a price or parseable timestamp. Each view
further cleans and reduces the previous one. Points and closes are partially aggregated before the shuffle and have at
most one row per coin per second or minute, regardless of how many pollers track the coin. This bound makes it safe to
partition them into fixed time blocks.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickloom.functions.columns import alias_columns, prevent_inlining, latest
from tickloom.functions.numbers import is_finite_positive
from tickloom.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    as_utc,
    floor_time,
    timestamp_literal,
    since_pushdown_filter,
    parse_time,
    shift_time,
)
from tickloom.operators.series import Series, with_time_frames

POLL_INTERVAL = timedelta(seconds=30)
LOOKBACK = timedelta(minutes=7)

PRICE_COLUMNS = ("timestamp", "id", "symbol", "price")

# Sort order within a coin. Price and symbol break timestamp ties so that metrics are deterministic.
TICK_ORDER = ("timestamp", "price", "symbol")

# Time span of one coin processed by a single task: 21,600 points at one per second, or 1,440 minute closes.
POINT_BLOCK = 6 * HOUR
CLOSE_BLOCK = DAY


def with_typed_time(ticks: DataFrame) -> DataFrame:
    """Parse a string ``timestamp`` column, setting unparseable values to null. No-op if it is already typed."""
    if not has_string_timestamp(ticks):
        return ticks
    return ticks.withColumn(
        "timestamp", prevent_inlining(parse_time(F.col("timestamp")))
    )


def readable_ticks(ticks: DataFrame) -> DataFrame:
    """Parse ``timestamp`` and drop ticks where it is null or unparseable."""
    return with_typed_time(ticks).where(F.col("timestamp").isNotNull())


def price_series(ticks: DataFrame) -> DataFrame:
    """Select ``PRICE_COLUMNS`` from ticks with a valid timestamp. Null ids and prices are retained."""
    return readable_ticks(
        ticks.select(*PRICE_COLUMNS).withColumn(
            "price", F.col("price").try_cast("double")
        )
    )


def get_recent_prices(
    ticks: DataFrame,
    now: datetime,
    lookback: timedelta = LOOKBACK,
    until: datetime | None = None,
) -> DataFrame:
    """Return the price series since ``now - lookback``. Future-dated ticks are retained unless after ``until``."""
    start = as_utc(now) - lookback
    if has_string_timestamp(ticks):
        ticks = ticks.where(since_pushdown_filter(F.col("timestamp"), start))
    recent = price_series(ticks).where(F.col("timestamp") >= timestamp_literal(start))
    return (
        recent
        if until is None
        else recent.where(F.col("timestamp") <= timestamp_literal(until))
    )


def filter_identified_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a valid timestamp and a non-null ``id``."""
    return readable_ticks(ticks.where(F.col("id").isNotNull()))


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a valid timestamp, a non-null ``id`` and a positive, finite price."""
    return filter_identified_ticks(ticks.where(is_finite_positive("price")))


def get_price_points(ticks: DataFrame) -> DataFrame:
    """Deduplicate priced ticks by ``id`` and ``timestamp``, keeping the highest ``price``."""
    return (
        priced_ticks(ticks)
        .groupBy("id", "timestamp")
        .agg(F.max("price").alias("price"))
    )


def to_point_series(points: DataFrame, row_count: int = 0) -> Series:
    """Build a series from rows unique by ``id`` and ``timestamp``, sizing tasks for ``row_count`` total rows."""
    return Series.by_time(points, ["id"], ["timestamp"], POINT_BLOCK, row_count)


def build_point_history(ticks: DataFrame) -> Series:
    """Build the price point series for ``ticks``. Triggers a count to size the tasks."""
    return to_point_series(get_price_points(ticks), ticks.count())


def compute_minute_closes(ticks: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the ``close`` (latest price) and any additional aggregates per ``id`` and ``minute_start``."""
    by_minute = priced_ticks(ticks).groupBy(
        "id", floor_time("timestamp", MINUTE).alias("minute_start")
    )
    return by_minute.agg(latest("price").alias("close"), *alias_columns(aggregates))


def to_close_series(closes: DataFrame, row_count: int = 0) -> Series:
    """Build a series from rows unique by ``id`` and ``minute_start``, sizing tasks for ``row_count`` total rows."""
    return Series.by_time(closes, ["id"], ["minute_start"], CLOSE_BLOCK, row_count)


def build_close_history(ticks: DataFrame) -> Series:
    """Build the minute close series for ``ticks``. Triggers a count to size the tasks."""
    return to_close_series(compute_minute_closes(ticks), ticks.count())


def value_at_minute_offset(column: str, offset: int, window: WindowSpec) -> Column:
    """Return ``column`` from the close exactly ``offset`` minutes away, or null if any minute up to it is missing."""
    is_contiguous = F.lead("minute_start", offset).over(window) == shift_time(
        "minute_start", offset * MINUTE
    )
    return F.when(is_contiguous, F.lead(column, offset).over(window))


def with_minute_offsets(
    closes: DataFrame, **offset_specs: tuple[str, int]
) -> DataFrame:
    """Add per-coin lag or lead columns. For example, ``previous=("close", -1)`` adds the previous minute's close."""

    def with_offset_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                name: value_at_minute_offset(column, offset, window)
                for name, (column, offset) in offset_specs.items()
            }
        )

    offsets = [offset for _, offset in offset_specs.values()]
    frame_bounds = [offset * MINUTE for offset in sorted({min(offsets), max(offsets)})]
    return with_time_frames(
        closes,
        ["id"],
        "minute_start",
        with_offset_columns,
        reach=frame_bounds,
        width=CLOSE_BLOCK,
    )


def compute_minute_returns(ticks: DataFrame) -> DataFrame:
    """Compute the price ``ratio`` and log return ``ret`` for each close that has a close in the previous minute."""
    pairs = with_minute_offsets(
        compute_minute_closes(ticks), previous=("close", -1)
    ).where(F.col("previous").isNotNull())
    ratio = F.col("close") / F.col("previous")
    return pairs.select(
        "id", "minute_start", "close", ratio.alias("ratio"), F.log(ratio).alias("ret")
    )


def has_string_timestamp(ticks: DataFrame) -> bool:
    """Return whether ``timestamp`` is still the raw string column written by the poller."""
    return isinstance(ticks.schema["timestamp"].dataType, StringType)
