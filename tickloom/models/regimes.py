"""Market regime detection using a Gaussian hidden Markov model (HMM) over market-wide minute features.

Each minute has two features: turbulence (return magnitude relative to each coin's average) and trend (directional
consistency over recent minutes). Each UTC day is an independent sequence, so the Baum-Welch E-step runs on all days in
parallel and Spark sums the sufficient statistics. Minutes without returns are treated as missing observations, and
state probabilities propagate across them through the transition matrix.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import clip
from tickloom.functions.time import DAY, MINUTE, floor_micros, micros
from tickloom.market.ticks import (
    CLOSE_BLOCK,
    compute_minute_closes,
    with_minute_offsets,
)
from tickloom.operators.series import with_time_frames
from tickloom.operators.walks import register_pickle_by_value
from tickloom.sources.workspace import materialize

REGIMES = ("calm", "trending", "turbulent")
FEATURES = ("turbulence", "trend")

_NUM_STATES = len(REGIMES)
_MAX_RETURN = 0.02
_MAX_SCORE = 5.0
_TREND_SPAN = 10 * MINUTE
_MIN_VARIANCE = 1e-3
_MIN_GAIN_PER_MINUTE = 2e-3


class _HiddenMarkovModel(NamedTuple):
    """A Gaussian HMM, defined by its transition matrix and per-state feature means and variances."""

    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def smooth(self, observations: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward and return per-minute state posteriors, expected transition counts and log-likelihood."""
        deviance = (observations[:, None] - self.means) ** 2 / self.variances + np.log(
            self.variances
        )
        log_emissions = -0.5 * np.nansum(deviance, axis=2)
        emissions = np.exp(log_emissions - log_emissions.max(axis=1, keepdims=True))
        forward = np.empty_like(emissions)
        backward = np.ones_like(emissions)
        scale = np.empty(len(emissions))
        prior = np.full(_NUM_STATES, 1 / _NUM_STATES)
        for minute in range(len(emissions)):
            scale[minute] = prior @ emissions[minute]
            forward[minute] = prior * emissions[minute] / scale[minute]
            prior = forward[minute] @ self.transitions
        emissions /= scale[:, None]
        for minute in range(len(emissions) - 1, 0, -1):
            backward[minute - 1] = self.transitions @ (
                emissions[minute] * backward[minute]
            )
        transition_counts = self.transitions * (
            forward[:-1].T @ (emissions * backward)[1:]
        )
        return (
            forward * backward,
            transition_counts,
            np.log(scale).sum() + log_emissions.max(axis=1).sum(),
        )

    def names(self) -> np.ndarray:
        """Return the regime name of each state.

        The state with the highest mean turbulence is turbulent. Of the other two, the one with the higher mean trend
        is trending and the other is calm.
        """
        *other_states, turbulent_state = np.argsort(self.means[:, 0])
        order = [
            *sorted(other_states, key=lambda state: self.means[state, 1]),
            turbulent_state,
        ]
        return np.array(REGIMES)[np.argsort(order)]


def label_regimes(ticks: DataFrame, max_iterations: int = 25) -> DataFrame:
    """Return the most likely ``regime``, its ``probability`` and the input features for each minute with a price."""
    register_pickle_by_value()
    minute_features = materialize(_build_minute_features(ticks))
    model = _fit_hmm(minute_features, max_iterations)

    def label_day(day_pdf: pd.DataFrame) -> pd.DataFrame:
        posteriors = model.smooth(_build_observation_matrix(day_pdf))[0][
            _get_minute_offsets(day_pdf)
        ]
        return day_pdf.assign(
            regime=model.names()[posteriors.argmax(axis=1)],
            probability=posteriors.max(axis=1).clip(max=1),
        )

    schema = minute_features.select(
        "*", F.lit(None).cast("string").alias("regime"), F.lit(0.0).alias("probability")
    ).schema
    labelled = minute_features.groupBy("day").applyInPandas(label_day, schema)
    minute_start = F.timestamp_micros("moment").alias("minute_start")
    return labelled.select(
        minute_start, "regime", "probability", "coin_count", *FEATURES
    )


def _build_minute_features(ticks: DataFrame) -> DataFrame:
    """Compute market-wide turbulence and trend for each minute.

    Returns are normalized by each coin's mean absolute return, so minutes are comparable whichever coins are polled.
    """
    closes = with_minute_offsets(compute_minute_closes(ticks), previous=("close", -1))
    ret = clip(F.log(F.expr("close / previous")), _MAX_RETURN)
    returns = materialize(closes.select("id", "minute_start", ret.alias("ret")))
    mean_abs_returns = returns.groupBy("id").agg(F.avg(F.abs("ret")).alias("habit"))
    normalized_return = clip(F.try_divide("ret", "habit"), _MAX_SCORE)
    minute_stats = (
        returns.join(mean_abs_returns, "id")
        .groupBy("minute_start")
        .agg(
            F.count("*").alias("coin_count"),
            F.avg(normalized_return).alias("drift"),
            F.avg(F.abs(normalized_return)).alias("size"),
        )
    )

    def with_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        trend_window = window.rangeBetween(1 - micros(_TREND_SPAN), 0)
        trend_strength = F.try_divide(
            F.abs(F.sum("drift").over(trend_window)),
            F.sum(F.abs("drift")).over(trend_window),
        )
        has_enough_samples = (
            F.count("drift").over(trend_window) > (_TREND_SPAN // MINUTE) // 2
        )
        return df.withColumns(
            {
                "turbulence": F.sqrt("size"),
                "trend": F.when(has_enough_samples, trend_strength),
            }
        )

    minute_features = with_time_frames(
        minute_stats,
        [],
        "minute_start",
        with_features,
        reach=[-_TREND_SPAN],
        width=CLOSE_BLOCK,
    )
    epoch_micros = F.unix_micros("minute_start")
    return minute_features.select(
        floor_micros(epoch_micros, DAY).alias("day"),
        epoch_micros.alias("moment"),
        "coin_count",
        *FEATURES,
    )


def _fit_hmm(minute_features: DataFrame, max_iterations: int) -> _HiddenMarkovModel:
    """Run Baum-Welch, one Spark job per iteration, until the log-likelihood converges or ``max_iterations`` is hit."""
    moments = (
        F.array(*(F.coalesce(agg_func(name), F.lit(0.0)) for name in FEATURES))
        for agg_func in (F.avg, F.var_pop)
    )
    count, global_mean, global_variance = minute_features.select(
        F.count("*"), *moments
    ).first()
    global_mean = np.array(global_mean)
    global_variance = np.maximum(global_variance, _MIN_VARIANCE)

    # Initialize each state to match its regime. The initial values also act as a prior worth one observation.
    prior_means = global_mean + np.sqrt(global_variance) * np.array(
        [[-0.5, -0.5], [0.0, 1.0], [1.0, 0.0]]
    )
    prior_transitions = 0.9 * np.eye(_NUM_STATES) + 0.1 / _NUM_STATES
    model = _HiddenMarkovModel(
        prior_transitions, prior_means, np.tile(global_variance, (_NUM_STATES, 1))
    )
    previous_log_likelihood = -np.inf
    for _ in range(max_iterations if count else 0):
        log_likelihood, transition_counts, weights, sums, sums_of_squares = _run_e_step(
            minute_features, model
        )
        means = (sums + prior_means) / (weights + 1)
        variances = np.maximum(
            (sums_of_squares + prior_means**2 + global_variance) / (weights + 1)
            - means**2,
            _MIN_VARIANCE,
        )
        model = _HiddenMarkovModel(
            (transition_counts + prior_transitions)
            / (transition_counts.sum(axis=1, keepdims=True) + 1),
            means,
            variances,
        )
        if log_likelihood - previous_log_likelihood < _MIN_GAIN_PER_MINUTE * count:
            break
        previous_log_likelihood = log_likelihood
    return model


def _run_e_step(minute_features: DataFrame, model: _HiddenMarkovModel) -> tuple:
    """Return the log-likelihood and per-state sufficient statistics.

    The statistics are the expected transition counts and each feature's weighted count, sum and sum of squares.
    """

    def compute_daily_stats(day_pdf: pd.DataFrame) -> pd.DataFrame:
        observations = _build_observation_matrix(day_pdf)
        posteriors, transition_counts, log_likelihood = model.smooth(observations)
        values = np.nan_to_num(observations)
        state_stats = np.hstack(
            [
                transition_counts,
                posteriors.T @ np.hstack([~np.isnan(observations), values, values**2]),
            ]
        )
        return pd.DataFrame(
            {"value": [log_likelihood, *state_stats.ravel()]}
        ).reset_index()

    daily_stats = minute_features.groupBy("day").applyInPandas(
        compute_daily_stats, "index int, value double"
    )
    log_likelihood, *totals = (
        total
        for _, total in sorted(daily_stats.groupBy("index").sum("value").collect())
    )
    split_indices = _NUM_STATES + len(FEATURES) * np.arange(3)
    return log_likelihood, *np.hsplit(
        np.reshape(totals, (_NUM_STATES, -1)), split_indices
    )


def _get_minute_offsets(day_pdf: pd.DataFrame) -> np.ndarray:
    return ((day_pdf["moment"] - day_pdf["moment"].min()) // micros(MINUTE)).to_numpy()


def _build_observation_matrix(day_pdf: pd.DataFrame) -> np.ndarray:
    """Build a matrix with one row per minute from the day's first record to its last, with NaN for missing values."""
    offsets = _get_minute_offsets(day_pdf)
    observations = np.full((offsets.max() + 1, len(FEATURES)), np.nan)
    observations[offsets] = day_pdf[list(FEATURES)]
    return observations
