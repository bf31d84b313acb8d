"""Leaderboards of the coins with the highest and lowest latest five-minute price change.

Both steps are top-k selections, which Spark applies to each partition before the shuffle. A hot coin therefore shuffles
only a few rows per partition, and no leaderboard pulls the whole market into a single task.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.feed.watchlists import explode_watchlists
from tickloom.functions.numbers import percent_change
from tickloom.functions.time import MINUTE, SECOND, floor_time, timestamp_literal
from tickloom.market.metrics import MetricsConfig
from tickloom.market.ticks import TICK_ORDER, get_price_points, get_recent_prices
from tickloom.operators.joins import join_null_safe
from tickloom.operators.skew import join_salted

BOARD_SIZE = 5
GAINERS = "gainers"
LOSERS = "losers"


def get_latest_changes(
    prices: DataFrame, group_cols: Sequence[str] = (), lag: int = MetricsConfig.long_lag
) -> DataFrame:
    """Return each coin's latest row with its ``change_5min``. A null change does not fall back to an older row."""
    newest_first = Window.partitionBy(*group_cols, "id").orderBy(
        *map(F.desc, TICK_ORDER)
    )
    recent = prices.withColumn("age", F.row_number().over(newest_first)).where(
        F.col("age") <= lag + 1
    )
    latest = recent.withColumn("base", F.lead("price", lag).over(newest_first)).where(
        F.col("age") == 1
    )
    return latest.withColumn(
        "change_5min", percent_change(F.col("price"), F.col("base"))
    ).drop("age", "base")


def summarize_latest_prices(prices: DataFrame) -> DataFrame:
    """Return one row per coin with its tick count and its latest timestamp, price and five-minute change."""
    counts = prices.groupBy("id").agg(F.count("*").alias("tick_count"))
    joined = join_null_safe(counts, get_latest_changes(prices), ["id"])
    return joined.select("id", "tick_count", "timestamp", "price", "change_5min")


def rank_top_movers(
    changes: DataFrame,
    group_cols: Sequence[str] = (),
    by: str = "change_5min",
    size: int = BOARD_SIZE,
) -> DataFrame:
    """Return the top gainers and losers with their ``board`` and ``rank``. Ties go to the lower id.

    Changes are not filtered by sign, so in a small or falling market a coin can appear on both leaderboards.
    """
    entries = changes.where(F.col(by).isNotNull()).withColumn(
        "board", F.explode(F.lit([GAINERS, LOSERS]))
    )
    gain = F.when(F.col("board") == GAINERS, F.col(by))
    rank_window = Window.partitionBy(*group_cols, "board").orderBy(
        gain.desc(), by, "id"
    )
    return entries.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= size
    )


def build_leaderboards(
    prices: DataFrame, group_cols: Sequence[str] = (), size: int = BOARD_SIZE
) -> DataFrame:
    """Build the gainers and losers leaderboards from a price series, per group if ``group_cols`` is given."""
    return rank_top_movers(
        get_latest_changes(prices, group_cols), group_cols, size=size
    )


def build_poller_leaderboards(
    prices: DataFrame, watchlists: DataFrame, size: int = BOARD_SIZE
) -> DataFrame:
    """Build both leaderboards for each poller, restricted to the coins on its watchlist."""
    changes = join_salted(
        explode_watchlists(watchlists),
        get_latest_changes(prices),
        "id",
        spread_by="poller_id",
    )
    leaderboards = rank_top_movers(changes, ["poller_id"], size=size)
    return leaderboards.select(
        "poller_id", "board", "rank", "id", "symbol", "change_5min"
    )


def build_robust_leaderboards(
    ticks: DataFrame,
    now: datetime,
    horizon: timedelta = 5 * MINUTE,
    span: timedelta = 2 * MINUTE,
    min_points: int = 3,
) -> DataFrame:
    """Rank coins by the change in median price between the ``span`` ending at ``now - horizon`` and the one at ``now``.

    Unlike the served leaderboards, these are robust to a single bad tick, future timestamps from clock skew, and stale
    coins. Ticks are deduplicated to one per coin per second, which bounds each median's input for any poller count.
    """
    recent = get_recent_prices(ticks, now, horizon + span, until=now)
    points = get_price_points(
        recent.withColumn("timestamp", floor_time("timestamp", SECOND))
    )

    def median_before(end: datetime) -> Column:
        price = F.when(
            F.col("timestamp").between(
                timestamp_literal(end - span), timestamp_literal(end)
            ),
            F.col("price"),
        )
        return F.when(F.count(price) >= min_points, F.median(price))

    medians = points.groupBy("id").agg(
        median_before(now - horizon).alias("base"), median_before(now).alias("price")
    )
    changes = medians.withColumn(
        "change", percent_change(F.col("price"), F.col("base"))
    )
    return rank_top_movers(changes, by="change").select(
        "board", "rank", "id", "base", "price", "change"
    )
