"""Per-coin GARCH(1,1) models of volatility clustering, fitted by Gaussian maximum likelihood with variance targeting.

The long-run variance is fixed at the coin's mean squared return, leaving only ``alpha`` and ``beta`` to estimate. Spark
aggregates ticks into minute returns and partitions them by coin. Each fit holds one value per minute of history in
memory, which is 4 MB per year regardless of polling frequency.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.market.ticks import compute_minute_returns
from tickloom.operators.walks import register_pickle_by_value

# Initial coarse grid. The search is then refined around the best point.
_ALPHAS = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7)
_BETAS = (0.0, 0.25, 0.5, 0.75, 0.88, 0.94, 0.97)
_GRID_STEPS = (0.05, 0.02, 0.008, 0.003, 0.001)
_MAX_PERSISTENCE = 0.9999

_FIT_SCHEMA = "id string, return_count bigint, omega double, alpha double, beta double, log_likelihood double"


def fit_garch(ticks: DataFrame, min_nonzero_returns: int = 50) -> DataFrame:
    """Fit GARCH(1,1) to all of each coin's minute returns in time order.

    Coins with fewer than ``min_nonzero_returns`` non-zero returns are skipped.
    """

    def fit_coin(returns: pa.Table) -> pa.Table:
        squared_returns = returns.sort_by("minute")["ret"].to_numpy() ** 2
        if np.count_nonzero(squared_returns) < min_nonzero_returns:
            return pa.table({})
        long_run_variance = squared_returns.mean()
        log_likelihood, alpha, beta = _search_parameters(
            squared_returns / long_run_variance
        )
        fit = {
            "id": returns["id"][0].as_py(),
            "return_count": len(squared_returns),
            "omega": (1 - alpha - beta) * long_run_variance,
            "alpha": alpha,
            "beta": beta,
            "log_likelihood": log_likelihood
            - 0.5 * len(squared_returns) * np.log(long_run_variance),
        }
        return pa.Table.from_pylist([fit])

    register_pickle_by_value()
    returns = compute_minute_returns(ticks).select(
        "id", F.unix_micros("minute_start").alias("minute"), "ret"
    )
    return returns.groupBy("id").applyInArrow(fit_coin, _FIT_SCHEMA)


def _search_parameters(squared_returns: np.ndarray) -> tuple[float, float, float]:
    """Find the best (log-likelihood, alpha, beta) by coarse-to-fine grid search. The input must have a mean of 1."""
    best_fit = _search_grid(squared_returns, np.array(_ALPHAS), np.array(_BETAS))
    for step in _GRID_STEPS:
        alphas, betas = (
            np.unique(np.maximum(centre + step * np.arange(-2, 3), 0))
            for centre in best_fit[1:]
        )
        best_fit = _search_grid(squared_returns, alphas, betas)
    return best_fit


def _search_grid(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float, float]:
    """Return the best (log-likelihood, alpha, beta) on the given grid.

    The conditional variance is 1 plus alpha times the beta-decayed sum of past shocks. The sums are computed with a
    recursive-doubling prefix scan.
    """
    betas = betas[betas + alphas.min() <= _MAX_PERSISTENCE]
    shocks = np.tile(np.concatenate([[0.0], squared_returns[:-1] - 1]), (len(betas), 1))
    for power in range((len(squared_returns) - 1).bit_length()):
        shocks[:, 2**power :] += betas[:, None] ** 2**power * shocks[:, : -(2**power)]

    fits = []
    for beta, decayed_shocks in zip(betas, shocks):
        valid_alphas = alphas[alphas + beta <= _MAX_PERSISTENCE]
        variances = 1 + valid_alphas[:, None] * decayed_shocks
        log_likelihoods = -0.5 * (np.log(variances) + squared_returns / variances).sum(
            axis=1
        )
        fits.append(
            (log_likelihoods.max(), valid_alphas[log_likelihoods.argmax()], beta)
        )
    return max(fits, key=lambda fit: fit[0])
