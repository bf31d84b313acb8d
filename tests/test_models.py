"""Test models against brute-force results where the solution is unique, otherwise on held-out or synthetic data."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, open_dataset
from tests.samples import at, make_df, collect_sorted, series, stamp, ticks
from tickloom.functions.time import (
    HOUR,
    MINUTE,
    timestamp_literal,
    parse_time,
    shift_time,
)
from tickloom.models import anomalies, forecasts, regimes
from tickloom.operators.eigen import compute_leading_eigenpair
from tickloom.operators.kmeans import refine_clusters
from tickloom.plans import models
from tickloom.plans.models import TRAINING_CUTOFF
from tickloom.plans.shared_sql import RETURNS_CTES
from tickloom.sources.dataset import read_table

CUTOFF = TRAINING_CUTOFF.replace(tzinfo=None)


@pytest.fixture(scope="module")
def sql(damaged_dataset):
    connection = open_dataset(damaged_dataset)
    return lambda statement: connection.sql(f"WITH {RETURNS_CTES} {statement}").df()


@pytest.fixture(scope="module")
def returns(sql) -> pd.DataFrame:
    return sql("SELECT id, minute_start, ret FROM returns ORDER BY ALL")


def to_sorted_pandas(df, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def test_market_factor_is_leading_eigenvector(spark, damaged_dataset, returns):
    return_matrix = (
        returns.pivot(index="id", columns="minute_start", values="ret")
        .fillna(0)
        .clip(-0.01, 0.01)
    )
    return_matrix = return_matrix[(return_matrix != 0).sum(axis=1) >= 20]
    unit_vectors = return_matrix.to_numpy() / np.linalg.norm(
        return_matrix, axis=1, keepdims=True
    )
    gram_matrix = unit_vectors @ unit_vectors.T

    actual = to_sorted_pandas(models.market_factor(spark, damaged_dataset), "id")
    loadings, (eigenvalue,) = actual.loading.to_numpy(), actual.eigenvalue.unique()
    assert (
        dict(zip(actual.id, actual.return_count))
        == (return_matrix != 0).sum(axis=1).to_dict()
    )
    assert np.linalg.norm(loadings) == pytest.approx(1) and loadings.sum() >= 0
    assert eigenvalue == pytest.approx(loadings @ gram_matrix @ loadings)
    assert eigenvalue == pytest.approx(np.linalg.eigvalsh(gram_matrix)[-1], rel=1e-3)
    assert (
        np.linalg.norm(gram_matrix @ loadings - eigenvalue * loadings)
        <= 1e-3 * eigenvalue
    )


@pytest.mark.parametrize(
    "shape", [(4, 6), (120, 40)], ids=["fewer rows than trials", "several passes"]
)
def test_leading_eigenpair_matches_numpy(spark, shape):
    rng = np.random.default_rng(0)
    matrix = np.outer(rng.normal(size=shape[0]), np.ones(shape[1])) + rng.normal(
        scale=0.5, size=shape
    )
    entries = [
        (f"{row:03}", column, value) for (row, column), value in np.ndenumerate(matrix)
    ]
    entries_df = make_df(spark, "row string, column bigint, value double", entries)
    eigenvector, eigenvalue = compute_leading_eigenpair(entries_df)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix @ matrix.T)
    assert eigenvalue == pytest.approx(eigenvalues[-1], rel=1e-4)
    expected = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    assert [loading for _, loading in collect_sorted(eigenvector)] == pytest.approx(
        expected, abs=1e-3
    )


def test_segments_converge_with_inertia_no_worse_than_market_cap_quintiles(
    spark, damaged_dataset, sql
):
    expected = sql("""
        SELECT id, log10(max(market_cap)) AS log_cap, log10(max(total_volume)) AS log_volume, log_move
        FROM priced JOIN (
            SELECT id, log10(0.00001 + avg(abs(ret))) AS log_move FROM returns GROUP BY id HAVING count(*) >= 10
        ) USING (id)
        GROUP BY ALL HAVING max(market_cap) > 0 AND max(total_volume) > 0 ORDER BY log_cap, id
    """)
    actual = to_sorted_pandas(
        models.coin_segments(spark, damaged_dataset), "log_cap", "id"
    )
    pd.testing.assert_frame_equal(actual.drop(columns="segment"), expected)

    features = expected.drop(columns="id").to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [points[actual.segment == segment] for segment in range(5)]
    nearest = np.linalg.norm(
        points[:, None] - [cluster.mean(axis=0) for cluster in clusters], axis=2
    ).argmin(axis=1)
    assert np.mean(nearest == actual.segment) >= 0.98

    def compute_inertia(groups: list[np.ndarray]) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 5))


def test_clustering_uses_every_label_when_most_rows_are_duplicates(spark):
    df = make_df(
        spark,
        "x double, label int",
        [(0.0, index % 3) for index in range(30)] + [(5.0, 2), (9.0, 2)],
    )
    assignments = set(collect_sorted(refine_clusters(df, ["x"], "label", 3)))
    assert sorted(label for _, label in assignments) == [0, 1, 2]


def log_likelihood(
    returns: np.ndarray, omega: float, alpha: float, beta: float
) -> float:
    variance, total = np.mean(returns**2), 0.0
    for value in returns:
        total -= 0.5 * (math.log(variance) + value**2 / variance)
        variance = omega + alpha * value**2 + beta * variance
    return total


def test_garch_fits_are_valid_and_no_worse_than_grid_search(
    spark, damaged_dataset, returns
):
    returns_by_coin = {
        coin: rows.ret.to_numpy()
        for coin, rows in returns.groupby("id")
        if (rows.ret != 0).sum() >= 50
    }
    fits = models.garch_fit(spark, damaged_dataset).collect()
    assert sorted(fit.id for fit in fits) == sorted(returns_by_coin) != []
    grid = [
        pair
        for pair in itertools.product((0, 0.05, 0.1, 0.2), (0, 0.5, 0.75, 0.88))
        if sum(pair) < 1
    ]
    for fit in fits:
        coin_returns = returns_by_coin[fit.id]
        assert fit.return_count == len(coin_returns)
        assert (
            fit.omega > 0
            and fit.alpha >= 0
            and fit.beta >= 0
            and fit.alpha + fit.beta < 1
        )
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(coin_returns, fit.omega, fit.alpha, fit.beta)
        )
        best = max(
            log_likelihood(
                coin_returns, (1 - alpha - beta) * np.mean(coin_returns**2), alpha, beta
            )
            for alpha, beta in grid
        )
        assert fit.log_likelihood >= best - 1e-6


def test_direction_forecast_performs_as_well_as_baseline(spark, damaged_dataset, sql):
    examples = sql("""
        SELECT now.id, now.minute_start, sign(now.ret) AS sign, (next.ret > 0)::INT AS label
        FROM returns AS now JOIN returns AS next
            ON next.id = now.id AND next.minute_start = now.minute_start + INTERVAL 1 MINUTE
        WHERE next.ret <> 0 ORDER BY ALL
    """)
    training = examples[examples.minute_start + MINUTE < CUTOFF]
    holdout = examples[examples.minute_start >= CUTOFF]
    baseline_error = np.mean(
        (holdout.sign.map(training.groupby("sign").label.mean()) - holdout.label) ** 2
    )

    result = forecasts.predict_direction(
        read_table(spark, damaged_dataset, "ticks"), TRAINING_CUTOFF
    )
    actual = to_sorted_pandas(result.predictions, "id", "minute_start")
    assert list(zip(actual.id, actual.label)) == list(zip(holdout.id, holdout.label))
    assert actual.p_up.between(0, 1).all()
    assert (result.error, result.baseline_error) == pytest.approx(
        (np.mean((actual.p_up - actual.label) ** 2), baseline_error)
    )
    assert result.error <= 1.01 * baseline_error


def test_volatility_forecast_outperforms_baseline(spark, damaged_dataset, sql):
    examples = sql("""
        , moves AS (
            SELECT id, time_bucket(INTERVAL 5 MINUTE, minute_start) AS bucket, avg(abs(ret)) AS move
            FROM returns GROUP BY ALL HAVING count(*) = 5
        )
        SELECT now.id, now.bucket, now.move AS current_move, next.move AS next_move
        FROM moves AS now JOIN moves AS next ON next.id = now.id AND next.bucket = now.bucket + INTERVAL 5 MINUTE
        ORDER BY ALL
    """)
    training = examples[examples.bucket + 5 * MINUTE < CUTOFF]
    holdout = examples[examples.bucket >= CUTOFF]
    baseline_error = np.mean(
        abs(
            np.sqrt(holdout.current_move * training.next_move.median())
            - holdout.next_move
        )
    )

    result = forecasts.predict_volatility(
        read_table(spark, damaged_dataset, "ticks"), TRAINING_CUTOFF
    )
    actual = to_sorted_pandas(result.predictions, "id", "bucket_start")
    np.testing.assert_allclose(
        actual[["current_move", "next_move"]], holdout[["current_move", "next_move"]]
    )
    assert np.isfinite(actual.forecast).all() and (actual.forecast >= 0).all()
    assert result.error == pytest.approx(
        np.mean(abs(actual.forecast - actual.next_move))
    )
    assert result.baseline_error == pytest.approx(baseline_error, rel=0.01)
    assert result.error < baseline_error


@pytest.mark.parametrize(
    ("predict", "time", "prediction", "step"),
    [
        (forecasts.predict_direction, "minute_start", "p_up", MINUTE),
        (forecasts.predict_volatility, "bucket_start", "forecast", 5 * MINUTE),
    ],
    ids=["direction", "volatility"],
)
def test_forecasts_have_no_lookahead_bias(
    spark, dataset, predict, time, prediction, step
):
    ticks_df = read_table(spark, dataset, "ticks")
    change_time = timestamp_literal(TRAINING_CUTOFF + 23 * HOUR)
    is_after = parse_time(F.col("timestamp")) >= change_time
    perturbed_df = ticks_df.withColumn(
        "price", F.when(is_after, F.col("price") * 3).otherwise(F.col("price"))
    )
    is_before = shift_time(time, step) <= change_time
    expected, actual = (
        predict(df, TRAINING_CUTOFF)
        .predictions.where(is_before)
        .select("id", time, prediction)
        for df in (ticks_df, perturbed_df)
    )
    assert_same_rows(
        actual.join(expected, ["id", time], "left_semi"),
        expected.join(actual, ["id", time], "left_semi"),
    )


def test_recovers_synthetic_regimes(spark):
    rng = np.random.default_rng(0)
    true_regimes = np.repeat(["calm", "trending", "calm", "turbulent"] * 4, 120)
    drift = np.where(true_regimes == "trending", 0.001, 0.0)
    volatility = np.where(true_regimes == "turbulent", 0.004, 0.0005)
    coin_series = [
        series(f"c{coin}", np.exp(np.cumsum(rng.normal(drift, volatility))), step=60)
        for coin in range(12)
    ]
    actual = collect_sorted(
        regimes.label_regimes(ticks(spark, *coin_series)),
        "minute_start",
        "regime",
        "probability",
    )
    assert [minute for minute, _, _ in actual] == [
        at(60 * minute) for minute in range(len(true_regimes))
    ]
    assert np.mean([regime for _, regime, _ in actual] == true_regimes) > 0.9
    assert all(1 / 3 <= probability <= 1 for _, _, probability in actual)


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng, rows = np.random.default_rng(0), []
    for coin, base_price in enumerate([1e-6, 1.0, 5e4]):
        for second in range(0, 30_000, 30):
            price, cap, volume = base_price * rng.lognormal(
                0, 0.002
            ), *1e9 * rng.lognormal(0, 0.002, size=2)
            last_updated = stamp(second - rng.integers(60).item())
            rows.append(
                [
                    stamp(second),
                    f"c{coin}",
                    "c",
                    price,
                    int(cap),
                    volume,
                    base_price * 99,
                    base_price / 99,
                    last_updated,
                ]
            )
    injected_anomalies = {
        "price": (3, 1e-5),
        "market_cap": (4, 0),
        "total_volume": (5, 1e11),
        "day_range": (6, 1e-8),
    }
    injected_anomalies["freshness"] = (8, stamp(-86_400))
    for index, (reason, (column, value)) in enumerate(injected_anomalies.items(), 1):
        rows[100 * index][column], rows[100 * index][2] = value, reason

    scored_df = anomalies.score_ticks(ticks(spark, rows, [(None,)]))
    assert scored_df.count() == len(rows) + 1
    top_scored_df = (
        scored_df.where(F.col("id").isNotNull())
        .orderBy(F.desc("score"))
        .limit(len(rows) // 100)
    )
    assert set(collect_sorted(top_scored_df, "symbol", "reason")) >= {
        (reason, reason) for reason in injected_anomalies
    }
