"""Technical indicators and trading signals, computed over each coin's full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import zero_if_negligible
from tickloom.market.metrics import MetricsConfig
from tickloom.market.ticks import (
    build_close_history,
    build_point_history,
    to_point_series,
    priced_ticks,
)
from tickloom.operators.series import Series, series_row_number, running_max
from tickloom.operators.skew import apply_per_series
from tickloom.operators.smoothing import DecayedSum, with_decayed_sums
from tickloom.sources.workspace import materialize

BACKTEST_PAIRS = ((3, 5), (5, 20), (20, 60))

# Relative differences below these tolerances are treated as floating-point noise.
_NOISE = 1e-9
_MACD_NOISE = 1e-8


def _decay_factor(span: int) -> float:
    """Return the weight that an exponential moving average (EMA) of ``span`` rows gives its previous value."""
    if span < 2:
        raise ValueError("An exponential average must span at least two rows")
    return 1 - 2 / (span + 1)


def true_ema(ticks: DataFrame, span: int = MetricsConfig.ema_rows) -> DataFrame:
    """Compute the exponential and simple moving averages of ``span`` rows for every priced tick."""
    decay, price = _decay_factor(span), F.col("price")
    simple_mean_config = MetricsConfig(["ema"], ema_rows=span)

    def compute_averages(series: Series) -> DataFrame:
        term = F.when(F.col("seq") == 1, price).otherwise((1 - decay) * price)
        numbered = simple_mean_config.over(series.with_totals(seq=series_row_number()))

        # Series that are not split into blocks are smoothed in the same tasks that assigned their row numbers.
        row_count = series.row_count if series.is_cut else 0
        return with_decayed_sums(
            numbered,
            ["id"],
            "seq",
            {"true_ema": DecayedSum(term, decay)},
            row_count=row_count,
        )

    order_by = ["timestamp", "price"]
    averages = apply_per_series(
        ticks.select("id", *order_by),
        ["id"],
        order_by,
        compute_averages,
        prepare=priced_ticks,
    )
    return averages.select(
        "id", "seq", "timestamp", "price", "true_ema", F.col("ema").alias("plain_mean")
    )


def macd(
    ticks: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute moving average convergence/divergence on minute closes. The signal span must differ from the other two.

    Smoothing is applied to each EMA's residual (close minus EMA), which depends only on price changes. Subtracting two
    small residuals is more precise than subtracting two EMAs of the same magnitude as the price.
    """
    if signal in (fast, slow):
        raise ValueError("The signal span must differ from the fast and the slow span")
    spans = {"fast_lead": fast, "slow_lead": slow, "signal_lead": signal}
    residuals = _smooth_price_changes(
        ticks,
        {
            name: DecayedSum(_decay_factor(n) * F.col("move"), _decay_factor(n))
            for name, n in spans.items()
        },
    )

    def apply_signal_ema(residual_col: str) -> Column:
        """Compute an EMA of an EMA as a weighted sum of the two single EMAs, using partial fractions."""
        inner_decay = _decay_factor(spans[residual_col])
        outer_decay = _decay_factor(signal)
        weight = (1 - outer_decay) * inner_decay / (inner_decay - outer_decay)
        return weight * F.col(residual_col) + (1 - weight) * F.col("signal_lead")

    close = F.col("close")
    return residuals.select(
        "id",
        "minute_start",
        close,
        (close - F.col("fast_lead")).alias("fast_ema"),
        (close - F.col("slow_lead")).alias("slow_ema"),
        zero_if_negligible(
            F.col("slow_lead") - F.col("fast_lead"), close * _MACD_NOISE
        ).alias("macd"),
        zero_if_negligible(
            apply_signal_ema("slow_lead") - apply_signal_ema("fast_lead"),
            close * _MACD_NOISE,
        ).alias("signal"),
    )


def rsi(ticks: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index on minute closes, once ``periods`` price changes are available."""
    decay, seq = 1 - 1 / periods, F.col("seq")

    # Scale up the initial changes to offset their decay, so the first output row is seeded with their simple mean.
    weight = F.pow(decay, F.least(seq - (periods + 1), F.lit(0))) / periods
    changes = {"gains": F.col("move"), "losses": -F.col("move")}
    sums = {
        name: DecayedSum(weight * F.greatest(change, F.lit(0.0)), decay)
        for name, change in changes.items()
    }
    rsi_value = F.coalesce(
        100 * F.try_divide("gains", F.col("gains") + F.col("losses")), F.lit(50.0)
    )
    return (
        _smooth_price_changes(ticks, sums)
        .where(seq > periods)
        .select("id", "minute_start", "close", rsi_value.alias("rsi"))
    )


def _smooth_price_changes(ticks: DataFrame, sums: dict[str, DecayedSum]) -> DataFrame:
    """Add ``sums`` to minute closes. Terms may reference ``move`` (close-to-close change) and ``seq`` (row number)."""
    previous = running_max(F.struct("minute_start", "close"), inclusive=False)
    closes = build_close_history(ticks).with_totals(
        seq=series_row_number(), previous=previous
    )
    changes = closes.to_frame().withColumn(
        "move", F.coalesce(F.col("close") - F.col("previous.close"), F.lit(0.0))
    )
    return with_decayed_sums(changes, ["id"], "seq", sums, row_count=closes.row_count)


def detect_band_breakouts(
    ticks: DataFrame, closes: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Find minute closes more than ``num_stddevs`` standard deviations from the mean of the prior ``closes`` rows."""

    def with_band(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(-closes, -1)
        is_full_window = F.lag("close", closes).over(window).isNotNull()
        mean = F.avg("close").over(frame)
        stddev = F.stddev_samp("close").over(frame)
        return df.withColumns(
            {"band_mean": F.when(is_full_window, mean), "band_deviation": stddev}
        )

    bands = build_close_history(ticks).with_neighbours(with_band, before=closes)
    scored = bands.withColumn(
        "z_score", F.try_divide(F.col("close") - F.col("band_mean"), "band_deviation")
    )
    side = F.when(F.col("z_score") > 0, "upper").otherwise("lower")
    return scored.where(F.abs("z_score") > num_stddevs).withColumn("side", side)


def detect_crossovers(ticks: DataFrame) -> DataFrame:
    """Find points where the fast ``ema`` metric crosses the slow ``sma``. Touching without crossing is ignored."""
    metrics = MetricsConfig(["sma", "ema"])
    spread = F.col("ema") - F.col("sma")
    tolerance = F.col("sma") * _NOISE

    def with_direction(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = metrics.derive(
            df.withColumn("oldest", F.lag("price", metrics.reach).over(window)), window
        )
        direction = F.when(spread > tolerance, "up").when(-spread > tolerance, "down")
        return df.withColumn(
            "direction", F.when(F.col("oldest").isNotNull(), direction)
        )

    def with_previous_direction(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous", F.lag("direction").over(window))

    directions = build_point_history(ticks).with_neighbours(
        with_direction, before=metrics.reach
    )
    directions = materialize(
        directions.where(F.col("direction").isNotNull()).drop("oldest")
    )
    lagged = to_point_series(directions).with_neighbours(
        with_previous_direction, before=1
    )
    crossovers = lagged.where(F.col("direction") != F.col("previous"))
    return crossovers.select("id", "timestamp", "direction", "price", "sma", "ema")


def backtest_crossovers(
    ticks: DataFrame, window_pairs: Sequence[tuple[int, int]] = BACKTEST_PAIRS
) -> DataFrame:
    """Compare the log return of going long while the fast moving average is above the slow one with buy-and-hold."""
    lengths = sorted({length for pair in window_pairs for length in pair})

    def with_positions(df: DataFrame, window: WindowSpec) -> DataFrame:
        means = {
            f"mean_{length}": _full_window_mean(length, window) for length in lengths
        }
        strategies = []
        for fast, slow in window_pairs:
            is_long = F.coalesce(
                F.col(f"mean_{fast}") > F.col(f"mean_{slow}") * (1 + _NOISE),
                F.lit(False),
            )
            was_long = F.lag(is_long, 1, False).over(window)
            params = [F.lit(fast).alias("fast"), F.lit(slow).alias("slow")]
            strategies.append(
                F.struct(*params, is_long.alias("is_long"), was_long.alias("was_long"))
            )
        next_return = F.log(F.lead("close").over(window) / F.col("close")).alias(
            "next_return"
        )
        return df.withColumns(means).select(
            *df.columns, next_return, F.array(*strategies).alias("rules")
        )

    positions = build_close_history(ticks).with_neighbours(
        with_positions, before=lengths[-1], after=1
    )
    strategy_return = F.coalesce(
        F.sum(F.when(F.col("is_long"), F.col("next_return"))), F.lit(0.0)
    )
    hold_return = F.log(
        F.max_by("close", "minute_start") / F.min_by("close", "minute_start")
    )
    return (
        positions.select("*", F.inline_outer("rules"))
        .groupBy("id", "fast", "slow")
        .agg(
            F.count_if(F.col("is_long") & ~F.col("was_long")).alias("trade_count"),
            zero_if_negligible(strategy_return, _NOISE).alias("strategy_return"),
            zero_if_negligible(hold_return, _NOISE).alias("hold_return"),
        )
    )


def _full_window_mean(length: int, window: WindowSpec) -> Column:
    """Return the mean of the last ``length`` closes, or null if fewer are available."""
    is_full_window = F.lag("close", length - 1).over(window).isNotNull()
    return F.when(
        is_full_window, F.sum("close").over(window.rowsBetween(1 - length, 0)) / length
    )
