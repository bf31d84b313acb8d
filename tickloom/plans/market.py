"""Market-wide queries: rankings, indexes, co-movement and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import comovement, overview, risk, sketches
from tickloom.sources.dataset import read_table


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank coins by market cap each hour, including market share and the previous hour's rank."""
    return overview.compute_market_dominance(read_table(spark, data_dir, "ticks"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted market index per minute."""
    return overview.compute_chained_index(read_table(spark, data_dir, "ticks"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining coins per minute and compute the cumulative advance-decline line."""
    return overview.compute_market_breadth(read_table(spark, data_dir, "ticks"))


def cross_rates(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Convert minute closes from dollars to units of ``base``, which defaults to the most frequently quoted coin."""
    return overview.compute_cross_rates(read_table(spark, data_dir, "ticks"), base)


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a coin's trading volume is well above its trailing median."""
    return overview.detect_volume_surges(read_table(spark, data_dir, "ticks"))


def coin_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta against the median market return."""
    return risk.compute_market_betas(read_table(spark, data_dir, "ticks"))


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's historical one-minute value at risk and expected shortfall at 95% confidence."""
    return risk.value_at_risk(*_read_ticks_and_watchlists(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations for coins that share a watchlist."""
    return comovement.compute_watchlist_correlations(
        *_read_ticks_and_watchlists(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins into connected components linked by strong return correlations."""
    return comovement.groups(*_read_ticks_and_watchlists(spark, data_dir))


def correlation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning forest of watchlist coins, weighted by correlation."""
    return comovement.build_correlation_forest(
        *_read_ticks_and_watchlists(spark, data_dir)
    )


def approx_twin_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's most correlated peer per 15-minute window, e.g. a wrapped token or a coordinated pump."""
    return comovement.find_most_correlated_coins(read_table(spark, data_dir, "ticks"))


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly market-wide quantiles of price changes between polls, for setting alert thresholds."""
    return sketches.estimate_move_quantiles(read_table(spark, data_dir, "ticks"))


def approx_active_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coin and provider quote counts for each hour over a trailing 24-hour window."""
    return sketches.estimate_active_coins(read_table(spark, data_dir, "ticks"))


def approx_busiest_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: widely polled coins that each account for over 1% of the tick table."""
    return sketches.find_heavy_hitter_coins(read_table(spark, data_dir, "ticks"))


def _read_ticks_and_watchlists(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ticks"), read_table(
        spark, data_dir, "watchlists"
    )
