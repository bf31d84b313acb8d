"""The five served metrics: two percent changes, two moving averages and volatility.

All use row-based rather than time-based windows. ``change_1min`` and ``change_5min`` match their names only at one tick
per 30 seconds, and ``ema`` is a simple moving average despite its name. See ``charts.compute_horizon_changes`` for
time-based changes and ``indicators.true_ema`` for an exponential average. A null price still counts as a row: the
averages ignore it, and a change from or to it is null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import percent_change
from tickloom.functions.time import SECOND, micros
from tickloom.market.ticks import (
    POLL_INTERVAL,
    PRICE_COLUMNS,
    TICK_ORDER,
    price_series,
    readable_ticks,
)
from tickloom.operators.series import Series, series_row_number
from tickloom.operators.skew import apply_per_series

CHANGES = ("change_1min", "change_5min")
MOVING_STATS = ("sma", "ema", "volatility")
METRICS = (*CHANGES, *MOVING_STATS)
METRIC_TABLE_COLUMNS = (*PRICE_COLUMNS, *METRICS)
REPORT_LINES = 20


@dataclass(frozen=True)
class MetricsConfig:
    """The metrics to compute, with their lags and window sizes in rows."""

    names: Sequence[str] = METRICS
    short_lag: int = 2
    long_lag: int = 10
    sma_rows: int = 5
    ema_rows: int = 3

    @property
    def reach(self) -> int:
        """The number of preceding rows the selected metrics require."""
        lookbacks = (
            self.short_lag,
            self.long_lag,
            self.sma_rows - 1,
            self.ema_rows - 1,
            self.sma_rows - 1,
        )
        return max(
            lookback for name, lookback in zip(METRICS, lookbacks) if name in self.names
        )

    def derive(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the selected metrics to a DataFrame with a ``price`` column, using an ordered per-series window."""
        price = F.col("price")
        lags = {"_short_base": self.short_lag, "_long_base": self.long_lag}
        slow_window = window.rowsBetween(1 - self.sma_rows, 0)
        fast_window = window.rowsBetween(1 - self.ema_rows, 0)
        columns = {
            "change_1min": percent_change(price, F.col("_short_base")),
            "change_5min": percent_change(price, F.col("_long_base")),
            "sma": F.avg(price).over(slow_window),
            "ema": F.avg(price).over(fast_window),
            "volatility": F.stddev_samp(price).over(slow_window),
        }
        lagged = df.withColumns(
            {name: F.lag(price, lag).over(window) for name, lag in lags.items()}
        )
        return lagged.withColumns({name: columns[name] for name in self.names}).drop(
            *lags
        )

    def over(self, series: Series) -> DataFrame:
        """Return the rows of ``series`` with the selected metrics added."""
        return series.with_neighbours(self.derive, before=self.reach)


def with_metrics(
    prices: DataFrame, metrics: MetricsConfig = MetricsConfig()
) -> DataFrame:
    """Add the metrics to a price series. Each coin's history starts at its first row in ``prices``."""
    return apply_per_series(prices, ["id"], TICK_ORDER, metrics.over)


def compute_metric_history(
    ticks: DataFrame, metrics: MetricsConfig = MetricsConfig()
) -> DataFrame:
    """Compute metrics for every parseable tick over its coin's full history, with its row number as ``seq``."""

    def compute_metrics(series: Series) -> DataFrame:
        return metrics.over(series.with_totals(seq=series_row_number()))

    history = apply_per_series(
        ticks, ["id"], TICK_ORDER, compute_metrics, prepare=price_series
    )
    return history.select("id", "seq", "timestamp", "price", *metrics.names)


def build_metrics_report(
    prices: DataFrame,
    lines: int = REPORT_LINES,
    metrics: MetricsConfig = MetricsConfig(),
) -> DataFrame:
    """Return the oldest ``lines`` rows of a price series with their metrics, numbered by ``line_no``.

    Metrics depend only on preceding rows, so the limit is applied first to avoid computing them for the rest.
    """
    order_by = ["timestamp", "id", *TICK_ORDER[1:]]
    oldest_prices = (
        prices.orderBy(*order_by)
        .limit(lines)
        .withColumn("line_no", F.row_number().over(Window.orderBy(*order_by)))
    )
    report = metrics.over(Series(oldest_prices, ["id"], ["line_no"]))
    return report.select("line_no", *PRICE_COLUMNS, *metrics.names).orderBy("line_no")


def audit_change_spans(
    ticks: DataFrame, lag: int = MetricsConfig.long_lag, tolerance: float = 0.2
) -> DataFrame:
    """Summarise, per coin, the time spanned by changes over ``lag`` rows, and count the spans outside ``tolerance``.

    The expected span is ``lag`` poll intervals. Multiple pollers on one coin shorten it, and missed polls lengthen it.
    """

    def with_span(df: DataFrame, window: WindowSpec) -> DataFrame:
        span = F.unix_micros("timestamp") - F.unix_micros(
            F.lag("timestamp", lag).over(window)
        )
        return df.withColumn("seconds", span / micros(SECOND))

    def compute_spans(series: Series) -> DataFrame:
        return series.with_neighbours(with_span, before=lag)

    spans = apply_per_series(
        ticks.select("id", "timestamp"),
        ["id"],
        ["timestamp"],
        compute_spans,
        prepare=readable_ticks,
    )
    seconds = F.col("seconds")
    expected_span = lag * POLL_INTERVAL
    return (
        spans.where(seconds.isNotNull())
        .groupBy("id")
        .agg(
            F.count("*").alias("change_count"),
            F.min(seconds).alias("min_seconds"),
            F.avg(seconds).alias("mean_seconds"),
            F.max(seconds).alias("max_seconds"),
            F.count_if(
                seconds < (expected_span * (1 - tolerance)).total_seconds()
            ).alias("too_short_count"),
            F.count_if(
                seconds > (expected_span * (1 + tolerance)).total_seconds()
            ).alias("too_long_count"),
        )
    )
