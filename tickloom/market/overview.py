"""Market-wide analytics: dominance, a cap-weighted index, breadth, cross rates and volume surges."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import latest
from tickloom.functions.numbers import is_finite_positive, sorted_median
from tickloom.functions.time import DAY, HOUR, floor_time, micros
from tickloom.market.ticks import (
    CLOSE_BLOCK,
    filter_identified_ticks,
    compute_minute_closes,
    compute_minute_returns,
    with_minute_offsets,
)
from tickloom.operators.medians import flagged_median, with_median_flag
from tickloom.operators.series import (
    Series,
    series_row_number,
    running_sum,
    series_sum,
    with_time_frames,
)
from tickloom.operators.skew import apply_per_series
from tickloom.sources.workspace import materialize

INDEX_BASE = 100
_HOURLY_BLOCK = 30 * DAY


def compute_market_dominance(ticks: DataFrame) -> DataFrame:
    """Rank coins by their latest market cap in each hour, adding their market share and previous hour's rank."""
    market_caps = _get_latest_per_hour(
        ticks.where(F.col("market_cap") > 0), "market_cap"
    ).withColumn("smallness", -F.col("market_cap"))

    def rank_by_cap(series: Series) -> DataFrame:
        return series.with_totals(
            cap_rank=series_row_number(),
            total=series_sum(F.col("market_cap").cast("double")),
        ).to_frame()

    def with_previous_rank(df: DataFrame, window: WindowSpec) -> DataFrame:
        previous_hour = window.rangeBetween(-micros(HOUR), -micros(HOUR))
        return df.withColumn("previous_rank", F.max("cap_rank").over(previous_hour))

    ranked = apply_per_series(
        materialize(market_caps), ["hour_start"], ["smallness", "id"], rank_by_cap
    ).select(
        "hour_start",
        "id",
        "market_cap",
        (F.col("market_cap") / F.col("total")).alias("share"),
        F.col("cap_rank").cast("int"),
    )
    return with_time_frames(
        ranked,
        ["id"],
        "hour_start",
        with_previous_rank,
        reach=[-HOUR],
        width=_HOURLY_BLOCK,
    )


def compute_chained_index(ticks: DataFrame) -> DataFrame:
    """Compute a cap-weighted index by chaining minute returns, so a coin's entry or exit does not shift its level."""
    closes = compute_minute_closes(ticks, cap=F.max("market_cap").cast("double"))
    weight = F.col("weight")
    lagged = with_minute_offsets(
        closes, previous=("close", -1), weight=("cap", -1)
    ).where(weight > 0)
    mean_return = F.sum(weight * F.log(F.col("close") / F.col("previous"))) / F.sum(
        weight
    )
    per_minute = lagged.groupBy("minute_start").agg(
        F.count("*").alias("coin_count"), mean_return.alias("ret")
    )
    chained = (
        _build_market_series(per_minute)
        .with_totals(level=running_sum(F.col("ret")))
        .to_frame()
    )
    return chained.select(
        "minute_start",
        "coin_count",
        F.exp("ret").alias("growth"),
        (INDEX_BASE * F.exp("level")).alias("index_level"),
    )


def compute_market_breadth(ticks: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged coins per minute, with their median ratio and advance-decline line."""
    ratio = F.col("ratio")
    ratios = materialize(compute_minute_returns(ticks).select("minute_start", ratio))
    per_minute = (
        with_median_flag(ratios, ["minute_start"], "ratio")
        .groupBy("minute_start")
        .agg(
            F.count_if(ratio > 1).alias("advancers"),
            F.count_if(ratio < 1).alias("decliners"),
            F.count_if(ratio == 1).alias("unchanged"),
            flagged_median("ratio").alias("median_ratio"),
        )
    )
    return (
        _build_market_series(per_minute)
        .with_totals(advance_line=running_sum(F.col("advancers") - F.col("decliners")))
        .to_frame()
    )


def compute_cross_rates(ticks: DataFrame, base: str | None = None) -> DataFrame:
    """Express every other coin's minute closes as a ``rate`` in units of ``base``, for minutes where both have a close.

    Prices are only fetched from the provider in dollars. ``base`` defaults to the coin with the most closes.
    """
    closes = materialize(compute_minute_closes(ticks))
    if base is None:
        most_frequent_coin = (
            closes.groupBy("id").count().orderBy(F.desc("count"), "id").first()
        )
        base = most_frequent_coin and most_frequent_coin.id
    is_base = F.col("id") == F.lit(base)
    base_closes = closes.where(is_base).withColumnsRenamed(
        {"id": "base_id", "close": "base_close"}
    )
    rate = (F.col("close") / F.col("base_close")).alias("rate")
    return (
        closes.where(~is_base)
        .join(base_closes, "minute_start")
        .select("id", "minute_start", "close", "base_id", rate)
    )


def detect_volume_surges(
    ticks: DataFrame, hours: int = 24, min_history: int = 2, min_ratio: float = 1.5
) -> DataFrame:
    """Find hours whose volume exceeds ``min_ratio`` times the coin's median over the preceding ``hours``.

    The provider reports a rolling 24-hour volume, so each hour uses its latest value rather than a sum.
    """

    def with_history(df: DataFrame, window: WindowSpec) -> DataFrame:
        trailing_window = window.rangeBetween(-micros(hours * HOUR), -1)
        return df.withColumn(
            "history", F.sort_array(F.collect_list("volume").over(trailing_window))
        )

    volumes = _get_latest_per_hour(
        ticks.withColumnRenamed("total_volume", "volume").where(
            is_finite_positive("volume")
        ),
        "volume",
    )
    block_width = max(_HOURLY_BLOCK, hours * HOUR)
    volume_history = with_time_frames(
        volumes,
        ["id"],
        "hour_start",
        with_history,
        reach=[-hours * HOUR],
        width=block_width,
    )
    history_hours = F.array_size("history")
    median_volume = sorted_median(F.col("history"), history_hours)
    volume_ratios = volume_history.where(history_hours >= min_history).select(
        *volumes.columns,
        median_volume.alias("usual_volume"),
        history_hours.alias("history_hours"),
        (F.col("volume") / median_volume).alias("ratio"),
    )
    return volume_ratios.where(F.col("ratio") > min_ratio)


def _get_latest_per_hour(ticks: DataFrame, column: str) -> DataFrame:
    by_coin_and_hour = filter_identified_ticks(ticks).groupBy(
        "id", floor_time("timestamp", HOUR).alias("hour_start")
    )
    return by_coin_and_hour.agg(latest(column).alias(column))


def _build_market_series(per_minute: DataFrame) -> Series:
    return Series.by_time(per_minute, [], ["minute_start"], CLOSE_BLOCK)
