"""Per-coin chart data, technical indicators and risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import charts, indicators, risk, swings
from tickloom.sources.dataset import read_table


def ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles at 1-minute, 5-minute, 1-hour and 1-day intervals."""
    return charts.candles(read_table(spark, data_dir, "ticks"))


def timed_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based percent changes (1 minute, 5 minutes, 24 hours), robust to missed or duplicate polls."""
    return charts.compute_horizon_changes(read_table(spark, data_dir, "ticks"))


def resampled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each coin's prices to 30-second intervals, forward-filling for up to 7 minutes."""
    return charts.resample_prices(read_table(spark, data_dir, "ticks"))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP)."""
    return charts.compute_time_weighted_averages(read_table(spark, data_dir, "ticks"))


def rolling_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour high and low from observed prices, flagging new highs and lows."""
    return charts.compute_rolling_range(read_table(spark, data_dir, "ticks"))


def approx_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample prices per coin and day for charting, within a 0.5% tolerance."""
    return charts.downsample_prices(read_table(spark, data_dir, "ticks"))


def exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average at each tick, alongside the simple mean that the metrics call ``ema``."""
    return indicators.true_ema(read_table(spark, data_dir, "ticks"))


def macd_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving average convergence divergence (MACD 12, 26, 9) on 1-minute closes."""
    return indicators.macd(read_table(spark, data_dir, "ticks"))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) on 1-minute closes."""
    return indicators.rsi(read_table(spark, data_dir, "ticks"))


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 1-minute closes outside the Bollinger Bands (two standard deviations) of the previous 20 closes."""
    return indicators.detect_band_breakouts(read_table(spark, data_dir, "ticks"))


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crossovers between the 3-row and 5-row moving averages."""
    return indicators.detect_crossovers(read_table(spark, data_dir, "ticks"))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three moving-average crossover strategies against buy-and-hold for each coin."""
    return indicators.backtest_crossovers(read_table(spark, data_dir, "ticks"))


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alternating peaks and troughs per coin, each confirmed by a 1% reversal."""
    return swings.detect_swings(read_table(spark, data_dir, "ticks"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility from 1-minute returns, so it is comparable across price levels."""
    return risk.compute_hourly_volatility(read_table(spark, data_dir, "ticks"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and recovery timestamp."""
    return risk.compute_max_drawdowns(read_table(spark, data_dir, "ticks"))
