"""Score every tick for how unusual it is, by empirical tail probabilities (Li et al., 2022).

Five deviations describe a tick, all free of scale so that one model serves every coin. The model is their histograms
over all ticks. A deviation that one tick in 10^n reaches scores n, and a value that is missing or impossible scores by
how rare that is. A tick's score is the root of the five squares, so one rare deviation outweighs several mild ones.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.numbers import sum_columns, is_finite_positive
from tickloom.functions.time import DAY, MINUTE, floor_micros, parse_time
from tickloom.market.ticks import PRICE_COLUMNS, with_typed_time
from tickloom.sources.workspace import materialize

ANOMALY_FEATURES = ("price", "market_cap", "total_volume", "day_range", "freshness")

_LEVEL_FEATURES = ANOMALY_FEATURES[:3]
_BASELINE_WINDOW = 15 * MINUTE

# Deviations are counted in bins of equal ratio, from a millionth to about 10. Bin 0 is for those that are missing.
_BINS = 96
_BINS_PER_DOUBLING = 4
_RESOLUTION = 1e-6


def score_ticks(ticks: DataFrame) -> DataFrame:
    """Every tick with its ``score`` and the ``reason``, which is the aspect that adds most to it."""
    bins = {
        f"{aspect}_bin": _bin(deviation)
        for aspect, deviation in zip(ANOMALY_FEATURES, _build_deviation_columns())
    }
    binned = materialize(
        _with_baselines(with_typed_time(ticks)).select(
            *PRICE_COLUMNS, *alias_columns(bins)
        )
    )

    histograms = np.zeros((len(ANOMALY_FEATURES), _BINS))
    for aspect, index, count in (
        binned.select(F.posexplode(F.array(*bins)))
        .groupBy("pos", "col")
        .count()
        .collect()
    ):
        histograms[aspect, index] = count
    scores = [
        F.get(F.lit(_compute_tail_scores(histogram)), name)
        for histogram, name in zip(histograms, bins)
    ]

    scored = binned.withColumn("scores", F.array(*scores))
    reason = F.get(
        F.lit(list(ANOMALY_FEATURES)),
        F.array_position("scores", F.array_max("scores")).cast("int") - 1,
    )
    total = F.sqrt(
        sum_columns(
            F.col("scores")[index] ** 2 for index in range(len(ANOMALY_FEATURES))
        )
    )
    return scored.select(*PRICE_COLUMNS, total.alias("score"), reason.alias("reason"))


def _with_baselines(ticks: DataFrame) -> DataFrame:
    """Add the median price, cap and volume of the tick's coin in its quarter hour."""
    placed = ticks.withColumn(
        "window", floor_micros(F.unix_micros("timestamp"), _BASELINE_WINDOW)
    )
    levels = {
        name: F.when(is_finite_positive(name), F.col(name)) for name in _LEVEL_FEATURES
    }
    medians = {
        f"usual_{name}": F.percentile_approx(level, 0.5, 100)
        for name, level in levels.items()
    }

    # Written down, the norms are broadcast if they are few. If not, adaptive execution can split a hot quarter hour.
    norms = materialize(placed.groupBy("id", "window").agg(*alias_columns(medians)))
    return placed.join(norms, ["id", "window"], "left")


def _build_deviation_columns() -> list[Column]:
    """How far a tick is off in each of ``ASPECTS``; null where that cannot be said."""
    levels = [
        F.when(
            is_finite_positive(name), F.abs(F.log(F.col(name) / F.col(f"usual_{name}")))
        )
        for name in _LEVEL_FEATURES
    ]
    above = F.log(F.try_divide("price", "high_24h"))
    below = F.log(F.try_divide("low_24h", "price"))
    outside = F.when(
        above.isNotNull() & below.isNotNull(), F.greatest(above, below, F.lit(0.0))
    )
    age = F.unix_seconds("timestamp") - F.unix_seconds(
        parse_time(F.col("last_updated"))
    )
    return [*levels, outside, F.abs(age) / DAY.total_seconds()]


def _bin(deviation: Column) -> Column:
    doublings = F.log2(1 + deviation / _RESOLUTION)
    return F.least(
        F.coalesce(1 + doublings * _BINS_PER_DOUBLING, F.lit(0)), F.lit(_BINS - 1)
    ).cast("int")


def _compute_tail_scores(histogram: np.ndarray) -> list[float]:
    """For each bin, minus the decimal logarithm of the share of ticks that are as far off or further."""
    reached = np.concatenate([histogram[:1], histogram[:0:-1].cumsum()[::-1]])
    return np.log10(max(histogram.sum(), 1) / np.maximum(reached, 1)).tolist()
