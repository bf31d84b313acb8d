"""Test boundary cases for charts, risk metrics and market views, using synthetic ticks and hand-computed values."""

import math

import pytest

from tests.samples import at, make_df, collect_sorted, series, stamp, ticks
from tickloom import schemas
from tickloom.functions.time import MINUTE
from tickloom.market import catalog, charts, cycles, overview, quality, risk
from tickloom.market.swings import detect_swings

HOUR, DAY = 3_600, 86_400


def points(spark, prices: dict[float, float]):
    """Build one coin's ticks from prices keyed by offset in seconds, plus invalid ticks that must be ignored."""
    invalid_rows = [
        (stamp(0), None, None, 1.0),
        (stamp(1), "alpha", None, 0.0),
        ("n/a", "alpha", None, 1.0),
    ]
    return ticks(
        spark,
        [(stamp(second), "alpha", None, price) for second, price in prices.items()],
        invalid_rows,
    )


def test_candle_end_is_exclusive_and_timestamp_ties_use_higher_price(spark):
    ticks_df = points(spark, {0: 2, 30: 1, 59: 3, 60: 9}).union(points(spark, {0: 4}))
    actual = collect_sorted(charts.candles(ticks_df, [MINUTE, 5 * MINUTE]).drop("id"))
    assert actual == [
        (1, at(0), 4, 4, 1, 3, 3),
        (1, at(60), 9, 9, 9, 9, 1),
        (5, at(0), 4, 9, 1, 9, 4),
    ]


def test_base_price_may_be_at_most_one_minute_stale(spark):
    changes = charts.compute_horizon_changes(
        points(spark, {0: 100, 120: 110, 121: 120, 180: 121})
    )
    assert collect_sorted(changes, "timestamp", "change_1min") == [
        (at(0), None),
        (at(120), 10),
        (at(121), None),
        (at(180), 10),
    ]


def test_resampling_forward_fills_for_up_to_420_seconds(spark):
    actual = collect_sorted(
        charts.resample_prices(points(spark, {0: 1, 901: 2})), "grid_time", "price"
    )
    assert actual == [(at(second), 1) for second in range(0, 421, 30)] + [
        (at(second), 2) for second in range(930, 1_321, 30)
    ]


def test_time_weighted_average_splits_duration_at_hour_boundary(spark):
    actual = collect_sorted(
        charts.compute_time_weighted_averages(
            points(spark, {HOUR - 40: 1, HOUR - 10: 5})
        ).drop("id")
    )
    assert actual == [(at(0), 40, 2), (at(HOUR), 410, 5)]


def test_rolling_range_covers_exactly_one_day_inclusive(spark):
    actual_df = charts.compute_rolling_range(points(spark, {0: 9, DAY: 1, DAY + 1: 5}))
    assert collect_sorted(actual_df.drop("id", "price")) == [
        (at(0), 9, 9, 1, False, False),
        (at(DAY), 9, 1, 2, False, True),
        (at(DAY + 1), 5, 1, 2, True, False),
    ]


def test_max_drawdown_ties_resolve_to_earliest(spark):
    actual = collect_sorted(
        risk.compute_max_drawdowns(points(spark, {0: 8, 10: 4, 20: 8, 30: 16, 40: 8}))
    )
    assert actual == [("alpha", 0.5, at(0), 8, at(10), 4, at(20))]


def test_swing_must_exceed_reversal_threshold(spark):
    actual_df = detect_swings(
        points(spark, {0: 8, 10: 4, 20: 2, 30: 3, 40: 4}), reversal=0.5
    )
    assert collect_sorted(actual_df.drop("id")) == [
        (1, "peak", at(0), 8, at(20)),
        (2, "trough", at(20), 2, at(40)),
    ]


def test_volatility_excludes_returns_across_missing_minutes(spark):
    ((*_, count, volatility, downside_volatility, largest_move),) = collect_sorted(
        risk.compute_hourly_volatility(points(spark, {0: 1, 60: 4, 120: 2, 240: 99}))
    )
    assert (count, volatility, downside_volatility, largest_move) == pytest.approx(
        (2, 5**0.5 * math.log(2), math.log(2), math.log(4))
    )


def test_index_is_weighted_by_previous_market_cap_and_breadth_counts_coins(spark):
    coins = {
        "up": ([1, 4], 3),
        "down": ([4, 1], 1),
        "flat": ([2, 2], 0),
        "new": ([None, 7], 99),
    }
    ticks_df = ticks(
        spark,
        *(
            series(coin, prices, step=60, market_cap=cap)
            for coin, (prices, cap) in coins.items()
        ),
    )
    assert collect_sorted(overview.compute_chained_index(ticks_df)) == [
        (at(60), 2, pytest.approx(2), pytest.approx(200))
    ]
    assert collect_sorted(overview.compute_market_breadth(ticks_df)) == [
        (at(60), 1, 1, 1, 1, 0)
    ]


def test_dominance_breaks_ties_by_id_and_has_no_rank_for_missing_hour(spark):
    ticks_df = ticks(
        spark,
        series("b", [1] * 3, step=HOUR, market_cap=5),
        series("a", [1] * 2, step=2 * HOUR, market_cap=5),
    )
    assert collect_sorted(
        overview.compute_market_dominance(ticks_df).drop("market_cap")
    ) == [
        (at(0), "a", 0.5, 1, None),
        (at(0), "b", 0.5, 2, None),
        (at(HOUR), "b", 1, 1, 2),
        (at(2 * HOUR), "a", 0.5, 1, None),
        (at(2 * HOUR), "b", 0.5, 2, 1),
    ]


def test_volume_surge_must_exceed_ratio_threshold(spark):
    hourly_series = (
        series("alpha", [1], hour * HOUR, total_volume=volume)
        for hour, volume in enumerate([1, 3, 3, 0, 6])
    )
    assert collect_sorted(
        overview.detect_volume_surges(ticks(spark, *hourly_series))
    ) == [("alpha", at(4 * HOUR), 6, 3, 3, 2)]


def test_gap_requires_at_least_two_poll_intervals(spark):
    ticks_df = ticks(
        spark,
        [
            (stamp(second), coin)
            for second in (0, 59, 119, 119, 238)
            for coin in ("alpha", None)
        ],
    )
    assert collect_sorted(quality.detect_gaps(ticks_df)) == [
        ("alpha", at(59), at(119), 60, 1),
        ("alpha", at(119), at(238), 119, 2),
    ]


def test_quote_is_stale_only_after_more_than_420_seconds(spark):
    ticks_df = ticks(
        spark,
        *(
            series(coin, [1] * 3, start, 210, last_updated=stamp(0))
            for start, coin in enumerate("ab")
        ),
    )
    assert collect_sorted(quality.detect_stale_quotes(ticks_df)) == [
        ("b", at(0), at(1), at(421), 3, 421)
    ]


def test_reverting_to_previous_symbol_starts_new_version(spark):
    ticks_df = ticks(
        spark,
        [
            (stamp(second), "alpha", symbol)
            for second, symbol in enumerate(["x", None, "x", "y", "x"])
        ],
    )
    actual = collect_sorted(catalog.build_symbol_history(ticks_df).drop("id"))
    assert actual == [
        (1, "x", at(0), at(3), 2),
        (2, "y", at(3), at(4), 1),
        (3, "x", at(4), None, 1),
    ]


def test_empty_leaderboard_breaks_streak_and_exit_window_ends_after_six_minutes(spark):
    ticks_df = ticks(
        spark,
        series(None, range(1, 12)),
        series(None, range(1, 12), 2_000),
        series(None, [22, 99], 660, 1),
    )
    runs = make_df(
        spark,
        schemas.CYCLE_RUN_SCHEMA,
        [(1, at(300)), (2, at(300)), (3, at(1_500)), (4, at(2_300))],
    )
    assert collect_sorted(cycles.compute_board_tenure(ticks_df, runs)) == [
        ("gainers", None, 3, 1, 2),
        ("losers", None, 3, 1, 2),
    ]
    gainers = cycles.compute_forward_returns(ticks_df, runs).where("board = 'gainers'")
    assert collect_sorted(gainers, "cycle_id", "growth") == [(1, 2), (2, 2), (4, None)]
