"""Cross-sectional market structure: common factor loadings and coin segmentation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import clip, is_finite_positive, has_multiple_values
from tickloom.market.ticks import (
    compute_minute_closes,
    compute_minute_returns,
    with_minute_offsets,
)
from tickloom.operators.eigen import compute_leading_eigenpair
from tickloom.operators.kmeans import refine_clusters
from tickloom.operators.series import Series
from tickloom.sources.workspace import materialize

SEGMENT_FEATURES = ("log_cap", "log_volume", "log_move")

# Avoids log(0) for coins whose price never changes.
_MOVE_FLOOR = 0.00001


def compute_factor_loadings(
    ticks: DataFrame, max_return: float = 0.01, min_returns: int = 20
) -> DataFrame:
    """Compute each coin's loading on the first principal component of the clipped, uncentred minute returns.

    Each coin's returns are L2-normalized so that volatile coins do not dominate the factor.
    """
    returns = compute_minute_returns(ticks).where(F.col("ret") != 0)
    clipped = materialize(
        returns.select(
            "id", "minute_start", clip(F.col("ret"), max_return).alias("ret")
        )
    )
    norm = F.sqrt(F.sum(F.expr("ret * ret")))
    coin_stats = clipped.groupBy("id").agg(
        F.count("*").alias("return_count"), norm.alias("norm")
    )
    coin_stats = coin_stats.where(F.col("return_count") >= min_returns)
    entries = clipped.join(coin_stats, "id").select(
        "id", F.unix_seconds("minute_start"), F.expr("ret / norm")
    )
    eigenvector, eigenvalue = compute_leading_eigenpair(
        entries.toDF("row", "column", "value")
    )
    loadings = coin_stats.join(eigenvector.toDF("id", "loading"), "id")
    return loadings.select(
        "id", "return_count", "loading", F.lit(eigenvalue).alias("eigenvalue")
    )


def cluster_coins(
    ticks: DataFrame, num_clusters: int = 5, min_returns: int = 10
) -> DataFrame:
    """Cluster coins by standardized market cap, volume and volatility, initialized from market cap quantiles."""
    features_df = materialize(_build_segment_features(ticks, min_returns))
    stats = (
        F.struct(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
        for name in SEGMENT_FEATURES
    )
    num_coins, *moments = features_df.select(F.count("*"), *stats).first()
    z_scores = {
        f"{name}_score": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, moments)
    }

    # Equivalent to ntile over market cap: bucket sizes differ by at most one, with the larger buckets first.
    by_cap = Series.in_blocks(
        features_df, [], ["log_cap", "id"], F.floor(F.col("log_cap") * 1000)
    )
    index, (min_size, remainder) = F.col("place") - 1, divmod(num_coins, num_clusters)
    bucket = F.floor(
        F.greatest(
            index / (min_size + 1), F.try_divide(index - remainder, F.lit(min_size))
        )
    ).cast("int")
    seeded = by_cap.numbered().withColumns({"segment": bucket, **z_scores})
    clustered = refine_clusters(
        materialize(seeded), list(z_scores), "segment", num_clusters
    )
    return clustered.select("id", *SEGMENT_FEATURES, "segment")


def _build_segment_features(ticks: DataFrame, min_returns: int) -> DataFrame:
    """Compute ``SEGMENT_FEATURES``, dropping coins with a null feature or fewer than ``min_returns`` returns."""
    volume = F.max(F.when(is_finite_positive("total_volume"), F.col("total_volume")))
    closes = with_minute_offsets(
        compute_minute_closes(ticks, cap=F.max("market_cap"), volume=volume),
        previous=("close", -1),
    )
    features_df = closes.groupBy("id").agg(
        F.count("previous").alias("returns"),
        F.log10(F.max("cap")).alias("log_cap"),
        F.log10(F.max("volume")).alias("log_volume"),
        F.log10(_MOVE_FLOOR + F.avg(F.abs(F.log(F.expr("close / previous"))))).alias(
            "log_move"
        ),
    )
    return features_df.where(F.col("returns") >= min_returns).drop("returns").dropna()
