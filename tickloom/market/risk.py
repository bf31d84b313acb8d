"""Risk metrics for coins and watchlists: volatility, drawdown, beta and value at risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feed.watchlists import explode_watchlists
from tickloom.functions.numbers import correlation, has_multiple_values
from tickloom.functions.time import DAY, HOUR, MINUTE, floor_time
from tickloom.market.comovement import build_hourly_vectors
from tickloom.market.ticks import compute_minute_returns, build_point_history
from tickloom.operators.medians import flagged_median, with_median_flag
from tickloom.operators.series import Series, series_row_number, running_max, series_sum
from tickloom.operators.skew import join_salted, apply_per_series
from tickloom.sources.workspace import materialize

MIN_MINUTES = 20


def compute_hourly_volatility(ticks: DataFrame) -> DataFrame:
    """Compute hourly realized and downside volatility: the root sum of squares of all and of negative minute returns."""
    ret = F.col("ret")
    return (
        compute_minute_returns(ticks)
        .groupBy("id", floor_time("minute_start", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(ret * ret)).alias("realized_volatility"),
            F.sqrt(F.sum(F.when(ret < 0, ret * ret).otherwise(0.0))).alias(
                "downside_volatility"
            ),
            F.max(F.abs(ret)).alias("largest_move"),
        )
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown and its recovery time. Ties resolve to the earliest drawdown."""
    price, time = F.col("price"), F.col("timestamp")
    tiebreaker = (-F.unix_micros(time)).alias("earliness")

    # A drawdown episode is keyed by the last time the price was at its peak, and ends with the recovery point.
    points = build_point_history(ticks).with_totals(
        peak=running_max(F.struct(price, tiebreaker, time)),
        episode=running_max(F.struct(price, time), inclusive=False),
    )
    peak = F.col("peak.price")
    drawdown = F.struct(
        (1 - price / peak).alias("drawdown"),
        tiebreaker,
        F.col("peak.timestamp").alias("peak_time"),
        peak.alias("peak_price"),
        time.alias("trough_time"),
        price.alias("trough_price"),
    )
    episodes = (
        points.to_frame()
        .groupBy("id", "episode.timestamp")
        .agg(
            F.max(drawdown).alias("fall"),
            F.max(F.when(price == peak, time)).alias("regained_at"),
        )
    )
    max_drawdowns = episodes.groupBy("id").agg(
        F.max(F.struct("fall", "regained_at")).alias("worst")
    )
    recovered_at = F.when(
        F.col("worst.fall.drawdown") > 0, F.col("worst.regained_at")
    ).alias("recovered_at")
    return max_drawdowns.select("id", "worst.fall.*", recovered_at).drop("earliness")


def compute_market_betas(
    ticks: DataFrame, min_coins: int = 5, min_minutes: int = MIN_MINUTES
) -> DataFrame:
    """Compute the beta and correlation of each coin's minute returns against the median return of all coins."""
    returns = materialize(
        compute_minute_returns(ticks).select("id", "minute_start", "ret")
    )
    market_returns = (
        with_median_flag(returns, ["minute_start"], "ret")
        .groupBy("minute_start")
        .agg(flagged_median("ret").alias("market"), F.count("*").alias("coins"))
        .where(F.col("coins") >= min_coins)
    )
    slope = F.when(
        has_multiple_values("ret"),
        F.try_divide(F.covar_pop("ret", "market"), F.var_pop("market")),
    ).otherwise(0.0)
    return (
        returns.join(market_returns, "minute_start")
        .groupBy("id")
        .agg(
            F.count("*").alias("minute_count"),
            F.when(has_multiple_values("market"), slope).alias("beta"),
            correlation("ret", "market").alias("correlation"),
        )
        .where(F.col("minute_count") >= min_minutes)
    )


def value_at_risk(
    ticks: DataFrame,
    watchlists: DataFrame,
    tail_denominator: int = 20,
    min_minutes: int = MIN_MINUTES,
) -> DataFrame:
    """Compute historical one-minute value at risk and expected shortfall for each equally weighted watchlist.

    The tail is the worst ``1 / tail_denominator`` of minutes. A minute is included only if at least half of the
    watchlist's entries have a return for it.
    """
    vectors = build_hourly_vectors(compute_minute_returns(ticks), "ratio")
    holdings = join_salted(
        explode_watchlists(watchlists),
        vectors,
        "id",
        spread_by="poller_id",
        fan_out=DAY // MINUTE,
    )
    portfolio_returns = (
        holdings.select(
            "poller_id",
            "list_size",
            "hour",
            F.posexplode("values").alias("minute", "ratio"),
        )
        .where(F.col("ratio").isNotNull())
        .groupBy("poller_id", "list_size", "hour", "minute")
        .agg(F.avg("ratio").alias("growth"), F.count("*").alias("coins"))
        .where(2 * F.col("coins") >= F.col("list_size"))
    )

    def filter_tail_returns(series: Series) -> DataFrame:
        ranked = series.with_totals(
            place=series_row_number(), minute_count=series_sum(F.lit(1))
        ).to_frame()
        count = F.col("minute_count")
        return ranked.where(
            (count >= min_minutes)
            & (F.col("place") <= F.ceil(count / tail_denominator))
        )

    tail_returns = apply_per_series(
        materialize(portfolio_returns.select("poller_id", "growth")),
        ["poller_id"],
        ["growth"],
        filter_tail_returns,
    )
    return tail_returns.groupBy("poller_id", "minute_count").agg(
        (1 - F.max("growth")).alias("value_at_risk"),
        (1 - F.avg("growth")).alias("expected_shortfall"),
    )
