"""Tests that sketches and approximate searches stay within their documented error bounds."""

import math

import numpy as np
import pytest

from tests.compare import open_dataset
from tests.samples import make_df, collect_sorted
from tickloom.operators.similarity import find_most_correlated, assign_tiles
from tickloom.plans import coins, market
from tickloom.plans.shared_sql import POINTS_CTES, READABLE_CTE, RETURNS_CTES


@pytest.fixture(scope="module")
def sql(damaged_dataset):
    return open_dataset(damaged_dataset).sql


def index_by_key(df, *key_columns: str) -> dict:
    """Group rows into pandas DataFrames by key, with timezone-naive timestamps to match DuckDB."""
    pandas_df = df.toArrow().to_pandas()
    for column in pandas_df.select_dtypes("datetimetz"):
        pandas_df[column] = pandas_df[column].dt.tz_convert(None)
    return dict(iter(pandas_df.groupby(list(key_columns))))


def test_move_quantiles_are_within_rank_error_bound(spark, damaged_dataset, sql):
    exact = sql(f"""
        WITH {POINTS_CTES},
        moves AS (
            SELECT timestamp, (price - lag(price) OVER coin) / lag(price) OVER coin * 100 AS move
            FROM points WINDOW coin AS (PARTITION BY id ORDER BY timestamp)
            QUALIFY timestamp <= lag(timestamp) OVER coin + INTERVAL 60 SECOND
        )
        SELECT date_trunc('hour', timestamp), list(move ORDER BY move) FROM moves GROUP BY ALL
    """).fetchall()
    actual = index_by_key(
        market.approx_move_quantiles(spark, damaged_dataset), "hour_start"
    )
    assert len(actual) == len(exact)
    for hour, moves in exact:
        assert sorted(actual[hour,].percent) == [1, 5, 50, 95, 99]
        for row in actual[hour,].itertuples():
            count = len(moves)
            min_rank = math.floor((row.percent / 100 - 0.002) * count)
            max_rank = math.ceil((row.percent / 100 + 0.002) * count)
            assert row.move_count == count
            assert (
                moves[max(min_rank, 1) - 1]
                <= row.move
                <= moves[min(max_rank, count) - 1]
            )


def test_active_coin_estimates_are_within_five_percent(spark, damaged_dataset, sql):
    exact = sql(f"""
        WITH {READABLE_CTE}, hourly AS (SELECT *, date_trunc('hour', timestamp) AS hour FROM readable WHERE id IS NOT NULL)
        SELECT last_hour, count(*), count(DISTINCT id),
            count(DISTINCT (id, last_updated)) FILTER (last_updated IS NOT NULL)
        FROM (SELECT DISTINCT hour AS last_hour FROM hourly)
        JOIN hourly ON hour BETWEEN last_hour - INTERVAL 23 HOUR AND last_hour GROUP BY ALL
    """).fetchall()
    actual = index_by_key(
        market.approx_active_coins(spark, damaged_dataset), "hour_start"
    )
    assert len(actual) == len(exact)
    for hour, tick_count, *distinct_counts in exact:
        (row,) = actual[hour,].itertuples()
        assert row.tick_count == tick_count
        assert [row.coin_estimate, row.quote_estimate] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_busiest_coins_include_all_heavy_hitters_above_one_percent(
    spark, damaged_dataset, sql
):
    counts = dict(
        sql(
            "SELECT id, count(*) FROM ticks WHERE id IS NOT NULL GROUP BY id"
        ).fetchall()
    )
    total = sum(counts.values())
    actual = collect_sorted(market.approx_busiest_coins(spark, damaged_dataset))
    assert (
        {coin for coin, _, _ in actual}
        >= {coin for coin, count in counts.items() if count > 0.01 * total}
        != set()
    )
    for coin, estimate, total_ticks in actual:
        assert total_ticks == total and counts[coin] >= 0.005 * total
        assert abs(estimate - counts[coin]) <= 0.005 * total


def test_chart_points_interpolate_each_day_within_half_a_percent(
    spark, damaged_dataset, sql
):
    daily_series = sql(f"""
        WITH {POINTS_CTES}
        SELECT id, timestamp::DATE, list(epoch_us(timestamp) ORDER BY timestamp), list(price ORDER BY timestamp)
        FROM points GROUP BY ALL
    """).fetchall()
    downsampled = {}
    for coin, time, price in collect_sorted(
        coins.approx_chart_points(spark, damaged_dataset)
    ):
        downsampled.setdefault((coin, time.date()), []).append(
            (round(time.timestamp() * 1e6), price)
        )
    assert len(downsampled) == len(daily_series)
    for coin, day, times, prices in daily_series:
        points = list(zip(times, prices))
        chart_points = downsampled[coin, day]
        assert set(chart_points) <= set(points) and (
            chart_points[0],
            chart_points[-1],
        ) == (points[0], points[-1])
        np.testing.assert_allclose(
            np.interp(times, *zip(*chart_points)), prices, rtol=0.005
        )
        anchors = [prices[0]]
        anchors.extend(
            price for price in prices if abs(price - anchors[-1]) > 0.002 * anchors[-1]
        )
        assert len(chart_points) <= 2 * len(anchors)


def count_recall_hits(vectors: dict, matches: dict) -> tuple[int, int]:
    """Validate each match and return the counts of near-optimal matches and of vectors with a qualifying neighbor."""
    vec_ids = list(vectors)
    correlations = np.atleast_2d(np.corrcoef(list(vectors.values()))) - 3 * np.eye(
        len(vec_ids)
    )
    for vec_id, (neighbor_id, correlation) in matches.items():
        assert (
            0.95
            <= correlation
            == pytest.approx(
                correlations[vec_ids.index(vec_id), vec_ids.index(neighbor_id)]
            )
        )
    max_correlations = {
        vec_id: row.max()
        for vec_id, row in zip(vec_ids, correlations)
        if row.max() >= 0.95
    }
    return sum(
        vec_id in matches and matches[vec_id][1] >= value - 0.02
        for vec_id, value in max_correlations.items()
    ), len(max_correlations)


def test_correlated_coins_match_brute_force_search(spark, damaged_dataset, sql):
    windows = {}
    for window, coin, returns in sql(f"""
        WITH {RETURNS_CTES}
        SELECT time_bucket(INTERVAL 15 MINUTE, minute_start), id, list(ret ORDER BY minute_start)
        FROM returns GROUP BY ALL HAVING count(*) = 15 AND count(DISTINCT ret) >= 10
    """).fetchall():
        windows.setdefault(window, {})[coin] = returns
    actual = {
        window: {row.id: (row.twin_id, row.correlation) for row in rows.itertuples()}
        for (window,), rows in index_by_key(
            market.approx_twin_coins(spark, damaged_dataset), "window_start"
        ).items()
    }
    assert set(actual) <= set(windows)
    hit_count, expected_count = np.sum(
        [
            count_recall_hits(vectors, actual.get(window, {}))
            for window, vectors in windows.items()
        ],
        0,
    )
    assert hit_count == expected_count > 0


def test_lsh_search_has_high_recall_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(300, 15))
    noisy_copies = originals + rng.normal(scale=0.3, size=originals.shape)
    duplicates = np.tile(rng.normal(size=15), (300, 1))
    vectors = {
        f"v{index}": vector.tolist()
        for index, vector in enumerate(np.vstack([originals, noisy_copies, duplicates]))
    }
    vectors_df = make_df(
        spark,
        "group bigint, id string, vector array<double>",
        [(0, *item) for item in vectors.items()],
    )
    actual = collect_sorted(
        find_most_correlated(vectors_df, threshold=0.95, tile_rows=64),
        "id",
        "partner",
        "correlation",
    )
    hit_count, expected_count = count_recall_hits(
        vectors, {vec_id: neighbor for vec_id, *neighbor in actual}
    )
    assert len(actual) == len({vec_id for vec_id, *_ in actual})
    assert hit_count >= 0.97 * expected_count > 500


def test_tile_size_stays_bounded_and_recall_high_with_strong_common_factor(spark):
    rng = np.random.default_rng(1)
    matrix = 2 * rng.normal(size=15) + rng.normal(size=(2_000, 15))
    vectors = {f"v{index}": vector.tolist() for index, vector in enumerate(matrix)}
    vectors_df = make_df(
        spark,
        "group bigint, id string, vector array<double>",
        [(0, *item) for item in vectors.items()],
    )
    tile_sizes = [
        size
        for (size,) in collect_sorted(
            assign_tiles(vectors_df, 0.95, tile_rows=64)
            .groupBy("order", "tile")
            .count(),
            "count",
        )
    ]
    assert max(tile_sizes) <= 64 and sum(tile_sizes) <= 13 * len(vectors)
    actual = collect_sorted(
        find_most_correlated(vectors_df, threshold=0.95, tile_rows=64),
        "id",
        "partner",
        "correlation",
    )
    hit_count, expected_count = count_recall_hits(
        vectors, {vec_id: neighbor for vec_id, *neighbor in actual}
    )
    assert hit_count >= 0.97 * expected_count > 100
