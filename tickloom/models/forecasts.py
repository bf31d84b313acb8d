"""Short-term forecasts of direction, volatility and price.

The direction and volatility models are trained on ticks before a cutoff and evaluated against a naive baseline on
ticks after it.
"""

import logging
from datetime import datetime
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import (
    sum_columns,
    sorted_median,
    has_multiple_values,
    zero_if_negligible,
)
from tickloom.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    timestamp_literal,
    micros,
    shift_time,
)
from tickloom.market.ticks import (
    CLOSE_BLOCK,
    compute_minute_closes,
    compute_minute_returns,
    with_minute_offsets,
)
from tickloom.operators.series import with_time_frames
from tickloom.sources.workspace import materialize

log = logging.getLogger(__name__)

# A minute return this large is usually a bad print (an erroneous price) that reverts in the next minute.
_OUTLIER_THRESHOLD = 0.15

_BUCKET_MINUTES = 5

_FIT_ITERATIONS = 6
_MIN_RESIDUAL = 1e-5


class Evaluation(NamedTuple):
    """Test-period predictions with the mean model and baseline errors, which are ``None`` if the test set is empty."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def predict_direction(ticks: DataFrame, cutoff: datetime) -> Evaluation:
    """Predict the probability ``p_up`` that a coin's next minute closes higher.

    Uses logistic regression on the last two returns, excluding minutes whose next return is zero. The error metric is
    the Brier score. The baseline is the rate at which same-sign returns were followed by a rise in the training set.
    """
    closes = with_minute_offsets(
        compute_minute_closes(ticks),
        next=("close", 1),
        previous=("close", -1),
        earlier=("close", -2),
    )
    ret = F.log(F.expr("close / previous"))
    next_ret = F.log(F.expr("next / close"))
    features = {
        "sign": F.signum(ret),
        "small_move": F.tanh(ret / 0.001),
        "large_move": F.tanh(ret / 0.01),
        "move_before": F.coalesce(
            F.tanh(F.log(F.expr("previous / earlier")) / 0.001), F.lit(0.0)
        ),
        "bad_print": F.when(F.abs(ret) > _OUTLIER_THRESHOLD, F.signum(ret)).otherwise(
            0.0
        ),
    }
    examples = materialize(
        closes.where(ret.isNotNull() & (next_ret != 0))
        .withColumns({"label": (next_ret > 0).cast("int"), **features})
        .select("id", "minute_start", "label", *features)
    )
    train_df = examples.where(
        shift_time("minute_start", 2 * MINUTE) <= timestamp_literal(cutoff)
    )

    up_rates = dict(train_df.groupBy("sign").agg(F.avg("label")).collect())
    baseline = F.get(
        F.lit([up_rates.get(sign, 0.5) for sign in (-1, 0, 1)]),
        F.col("sign").cast("int") + 1,
    )
    has_both_labels = (
        up_rates and max(up_rates.values()) > 0 and min(up_rates.values()) < 1
    )
    p_up = (
        _fit_logistic_regression(train_df, list(features))
        if has_both_labels
        else baseline
    )

    test_df = examples.where(
        F.col("minute_start") >= timestamp_literal(cutoff)
    ).withColumn("p_up", p_up)
    errors = test_df.select(
        *(
            F.avg((prediction - F.col("label")) ** 2)
            for prediction in (F.col("p_up"), baseline)
        )
    ).first()
    log.info("Direction after %s: Brier score %s, baseline %s", cutoff, *errors)
    return Evaluation(test_df.select("id", "minute_start", "label", "p_up"), *errors)


def _fit_logistic_regression(train_df: DataFrame, features: list[str]) -> Column:
    """Fit a logistic regression for ``label`` and return the predicted probability as a column expression."""
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=30).fit(assembled)
    logit = sum_columns(
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-logit - model.intercept))


def predict_volatility(ticks: DataFrame, cutoff: datetime) -> Evaluation:
    """Forecast each coin's move (mean absolute return) over the next five minutes, scored by mean absolute error.

    The baseline is the geometric mean of the current move and the median training move. The ``forecast`` is a linear
    combination of the baseline, the coin's median move over the last hour, its current move excluding outliers, and the
    expected reversion if the last price was a bad print. Weights are fitted on the training set, starting from the
    baseline.
    """
    examples = materialize(_build_volatility_examples(ticks))
    train_df = examples.where(
        shift_time("bucket_start", 2 * _BUCKET_MINUTES * MINUTE)
        <= timestamp_literal(cutoff)
    )
    median_move = train_df.select(F.percentile_approx("next_move", 0.5)).first()[0]
    baseline = (
        F.col("current_move")
        if median_move is None
        else F.sqrt(F.col("current_move") * median_move)
    )
    terms = [baseline, F.col("hour_level"), F.col("calm_move"), F.col("rebound")]
    forecast = (
        F.col("hour_level")
        if median_move is None
        else _fit_least_absolute_deviations(train_df, terms, F.col("next_move"))
    )

    test_df = examples.where(
        F.col("bucket_start") >= timestamp_literal(cutoff)
    ).withColumn("forecast", forecast)
    abs_errors = [
        F.abs(prediction - F.col("next_move"))
        for prediction in (F.col("forecast"), baseline)
    ]
    errors = test_df.select(*map(F.avg, abs_errors)).first()
    log.info(
        "Volatility after %s: mean absolute error %s, baseline %s", cutoff, *errors
    )
    return Evaluation(
        test_df.select("id", "bucket_start", "current_move", "next_move", "forecast"),
        *errors,
    )


def _fit_least_absolute_deviations(
    train_df: DataFrame, terms: list[Column], target: Column
) -> Column:
    """Fit a non-negative linear combination of ``terms`` that approximately minimizes mean absolute error (MAE).

    Uses iteratively reweighted least squares, with one global aggregation per iteration. The fit starts from the first
    term alone and never returns a result with a higher training error.
    """
    num_terms = len(terms)
    weights, candidates = np.eye(num_terms)[0], []
    for _ in range(_FIT_ITERATIONS):
        prediction = sum_columns(
            term * float(weight) for term, weight in zip(terms, weights)
        )
        # Floor residuals relative to the previous iteration's MAE so that near-zero residuals do not dominate the fit.
        residual = F.abs(prediction - target)
        floor = max(candidates[-1][0] / 100 if candidates else 0, _MIN_RESIDUAL)
        residuals_df = train_df.select(
            F.array(*terms, target).alias("x"),
            residual.alias("miss"),
            F.greatest(residual, F.lit(floor)).alias("by"),
        )
        moments = (
            f"sum(x[{row}] * x[{column}] / by)"
            for row in range(num_terms)
            for column in range(num_terms + 1)
        )
        error, *sums = residuals_df.selectExpr("avg(miss)", *moments).first()
        candidates.append((error, prediction))
        weights = _solve_non_negative_least_squares(
            *np.hsplit(np.reshape(sums, (num_terms, -1)), [num_terms])
        )
    return min(candidates, key=lambda candidate: candidate[0])[1]


def _solve_non_negative_least_squares(
    gram_matrix: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a small system of normal equations for non-negative weights by enumerating subsets of free variables."""
    num_terms = len(gram_matrix)
    solutions = [np.zeros(len(gram_matrix))]
    for free_indices in (
        list(subset)
        for count in range(num_terms)
        for subset in combinations(range(num_terms), count + 1)
    ):
        solutions.append(np.zeros(num_terms))
        solutions[-1][free_indices] = np.linalg.lstsq(
            gram_matrix[np.ix_(free_indices, free_indices)], rhs[free_indices, 0]
        )[0]
    return max(
        (weights for weights in solutions if weights.min() >= 0),
        key=lambda weights: weights @ rhs[:, 0],
    )


def _build_volatility_examples(ticks: DataFrame) -> DataFrame:
    """Build features and the ``next_move`` target for each complete bucket immediately followed by another."""
    bucket_width = _BUCKET_MINUTES * MINUTE
    abs_return = F.abs("ret")
    last_abs_return = F.max_by(abs_return, "minute_start")
    ends_on_bad_print = (last_abs_return > _OUTLIER_THRESHOLD) & (
        F.abs(F.sum("ret")) > _OUTLIER_THRESHOLD
    )
    moves = (
        compute_minute_returns(ticks)
        .groupBy("id", floor_time("minute_start", bucket_width).alias("bucket_start"))
        .agg(
            F.count("*").alias("returns"),
            F.avg(abs_return).alias("current_move"),
            F.coalesce(
                F.avg(F.when(abs_return <= _OUTLIER_THRESHOLD, abs_return)), F.lit(0.0)
            ).alias("calm_move"),
            F.when(ends_on_bad_print, last_abs_return / _BUCKET_MINUTES)
            .otherwise(0.0)
            .alias("rebound"),
        )
        .where(F.col("returns") == _BUCKET_MINUTES)
    )

    def with_rolling_median_and_target(df: DataFrame, window: WindowSpec) -> DataFrame:
        last_hour_moves = F.sort_array(
            F.collect_list("current_move").over(
                window.rangeBetween(1 - micros(HOUR), 0)
            )
        )
        is_contiguous = F.lead("bucket_start").over(window) == shift_time(
            "bucket_start", bucket_width
        )
        next_move = F.when(is_contiguous, F.lead("current_move").over(window))
        windowed = df.withColumns({"hour": last_hour_moves, "next_move": next_move})
        return windowed.withColumn(
            "hour_level", sorted_median(F.col("hour"), F.array_size("hour"))
        ).drop("hour")

    frame_bounds = [-HOUR, bucket_width]
    windowed = with_time_frames(
        moves,
        ["id"],
        "bucket_start",
        with_rolling_median_and_target,
        reach=frame_bounds,
        width=CLOSE_BLOCK,
    )
    return windowed.where(F.col("next_move").isNotNull())


def predict_closes(ticks: DataFrame, min_samples: int = 20) -> DataFrame:
    """Fit an AR(1) model to each coin's minute returns and forecast the close following its last return."""
    closes = with_minute_offsets(
        compute_minute_closes(ticks), previous=("close", -1), earlier=("close", -2)
    )
    returns = closes.withColumns(
        {
            "y": F.log(F.expr("close / previous")),
            "x": F.log(F.expr("previous / earlier")),
        }
    )
    fits = (
        returns.where(F.col("y").isNotNull())
        .groupBy("id")
        .agg(
            F.count("x").alias("sample_count"),
            has_multiple_values("x").alias("is_solvable"),
            zero_if_negligible(F.regr_intercept("y", "x"), 1e-12).alias("intercept"),
            zero_if_negligible(F.regr_slope("y", "x"), 1e-12).alias("slope"),
            shift_time(F.max("minute_start"), MINUTE).alias("forecast_minute"),
            F.max_by("close", "minute_start").alias("close"),
            F.max_by("y", "minute_start").alias("y"),
        )
        .where((F.col("sample_count") >= min_samples) & F.col("is_solvable"))
    )
    forecast = F.expr("close * exp(intercept + slope * y)").alias("forecast_close")
    return fits.select(
        "id", "sample_count", "intercept", "slope", "forecast_minute", forecast
    )
