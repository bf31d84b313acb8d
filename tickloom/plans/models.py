"""Models trained on the tick history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, forecasts, garch, regimes, structure
from tickloom.sources.dataset import read_table

TRAINING_CUTOFF = datetime(2025, 3, 5, tzinfo=UTC)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dominant common factor of coin returns and compute each coin's loading."""
    return structure.compute_factor_loadings(read_table(spark, data_dir, "ticks"))


def coin_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into five segments by size, trading volume and volatility."""
    return structure.cluster_coins(read_table(spark, data_dir, "ticks"))


def direction_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each coin closes higher in the next minute.

    Trains on data before ``cutoff`` and returns predictions from ``cutoff`` onward.
    """
    return forecasts.predict_direction(
        read_table(spark, data_dir, "ticks"), cutoff
    ).predictions


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each coin's volatility over the next five minutes.

    Trains on data before ``cutoff`` and returns predictions from ``cutoff`` onward.
    """
    return forecasts.predict_volatility(
        read_table(spark, data_dir, "ticks"), cutoff
    ).predictions


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoregressive model per coin and forecast the next minute's close."""
    return forecasts.predict_closes(read_table(spark, data_dir, "ticks"))


def garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per coin to capture volatility clustering."""
    return garch.fit_garch(read_table(spark, data_dir, "ticks"))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each minute as calm, trending or turbulent using a hidden Markov model."""
    return regimes.label_regimes(read_table(spark, data_dir, "ticks"))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's anomaly score from its price, market cap, volume, range and freshness."""
    return anomalies.score_ticks(read_table(spark, data_dir, "ticks"))
