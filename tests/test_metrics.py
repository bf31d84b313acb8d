"""Test the serving-layer metrics and leaderboards against hand-computed values."""

from datetime import timedelta

import pytest

from tests.samples import at, collect_sorted, series, stamp, ticks
from tickloom.market.boards import build_leaderboards, build_robust_leaderboards
from tickloom.market.metrics import (
    METRICS,
    MetricsConfig,
    build_metrics_report,
    compute_metric_history,
)
from tickloom.market.ticks import price_series, get_recent_prices

# Columns: price, change_1min, change_5min, sma, ema, volatility.
REGULAR_SERIES = [
    (100, None, None, 100, 100, None),
    (102, None, None, 101, 101, 1.414214),
    (101, 1.0, None, 101, 101, 1.0),
    (105, 2.94, None, 102, 102.666667, 2.160247),
    (110, 8.91, None, 103.6, 105.333333, 4.037326),
    (108, 2.86, None, 105.2, 107.666667, 3.834058),
    (107, -2.73, None, 106.2, 108.333333, 3.420526),
    (111, 2.78, None, 108.2, 108.666667, 2.387467),
    (115, 7.48, None, 110.2, 111, 3.114482),
    (120, 8.11, None, 112.2, 115.333333, 5.357238),
    (125, 8.7, 25.0, 115.6, 120, 7.127412),
    (119, -0.83, 16.67, 118, 121.333333, 5.291503),
]
SERIES_WITH_ZERO_AND_NULL = [
    (0, None, None, 0, 0, None),
    (10, None, None, 5, 5, 7.071068),
    (20, None, None, 10, 10, 10.0),
    (None, None, None, 10, 15, 10.0),
    (30, 50.0, None, 15, 25, 12.909944),
    (60, None, None, 30, 45, 21.602469),
]


def make_price_change_ticks(coin: str | None, percent: float | None) -> list[dict]:
    """Build the shortest tick series with a five-minute change of ``percent``."""
    return series(coin, [100.0] * 10 + [None if percent is None else 100.0 + percent])


def board(leaderboards, name: str) -> list[str | None]:
    return [
        coin
        for board_name, _, coin in collect_sorted(leaderboards, "board", "rank", "id")
        if board_name == name
    ]


@pytest.mark.parametrize(
    "expected",
    [REGULAR_SERIES, SERIES_WITH_ZERO_AND_NULL],
    ids=["regular", "zero and null"],
)
@pytest.mark.parametrize("step", [30, 50_000])
def test_metrics_use_row_based_windows(spark, expected, step):
    history = compute_metric_history(
        ticks(spark, series("alpha", [row[0] for row in expected], step=step))
    )
    actual = [row[1:] for row in collect_sorted(history, "seq", "price", *METRICS)]
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_constant_prices_have_exactly_zero_volatility(spark):
    history = compute_metric_history(ticks(spark, series("alpha", [0.1] * 7)))
    assert collect_sorted(history.where("seq > 1").select("volatility").distinct()) == [
        (0.0,)
    ]


def test_simultaneous_ticks_are_ordered_by_price_and_null_ids_form_one_series(spark):
    history = compute_metric_history(
        ticks(spark, series(None, [30.0, None, 10.0, 10.0], step=0))
    )
    assert collect_sorted(history, "seq", "price", "change_1min") == [
        (1, None, None),
        (2, 10.0, None),
        (3, 10.0, None),
        (4, 30.0, 200.0),
    ]


def test_window_frames_are_configurable(spark):
    config = MetricsConfig(["change_1min", "sma"], short_lag=1, sma_rows=2)
    history = compute_metric_history(
        ticks(spark, series("alpha", [10.0, 20.0, 10.0])), config
    )
    assert collect_sorted(history, "seq", "change_1min", "sma") == [
        (1, None, 10.0),
        (2, 100.0, 15.0),
        (3, -50.0, 15.0),
    ]


def test_lookback_includes_start_boundary_and_future_ticks(spark):
    timestamps = [
        stamp(179),
        stamp(180),
        stamp(660),
        "2025-03-04T19:05:00-05:00",
        "2025-03-05T05:00:00+05:00",
        "n/a",
    ]
    ticks_df = ticks(spark, [(timestamp, "alpha") for timestamp in timestamps])
    assert collect_sorted(get_recent_prices(ticks_df, at(600)), "timestamp") == [
        (at(180),),
        (at(300),),
        (at(660),),
    ]
    assert collect_sorted(
        get_recent_prices(ticks_df, at(600), timedelta(minutes=6), until=at(600)),
        "timestamp",
    ) == [(at(300),)]


def test_leaderboards_do_not_filter_by_sign_and_break_ties_by_id(spark):
    changes = {"a": 5.0, "c": 2.5, "b": 2.5, "d": 0.0, "e": -1.0, "f": -4.0}
    leaderboards = build_leaderboards(
        price_series(
            ticks(
                spark, *(make_price_change_ticks(*change) for change in changes.items())
            )
        )
    )
    assert board(leaderboards, "gainers") == ["a", "b", "c", "d", "e"]
    assert board(leaderboards, "losers") == ["f", "e", "d", "b", "c"]


def test_leaderboards_exclude_coins_whose_latest_change_is_null(spark):
    latest_null = make_price_change_ticks("lapsed", 50.0) + series(
        "lapsed", [None], start=400
    )
    too_short = series("short", [1.0] * 9 + [2.0])
    leaderboards = build_leaderboards(
        price_series(
            ticks(
                spark,
                latest_null,
                too_short,
                make_price_change_ticks("a", 1.0),
                make_price_change_ticks(None, 1.0),
            )
        )
    )
    assert (
        board(leaderboards, "gainers") == board(leaderboards, "losers") == [None, "a"]
    )


def test_metrics_report_shows_oldest_rows(spark):
    prices = price_series(
        ticks(spark, series("b", [1.0, 3.0, 9.0]), series("a", [5.0, 7.0], start=30))
    )
    assert collect_sorted(
        build_metrics_report(prices, lines=3), "line_no", "id", "sma"
    ) == [
        (1, "b", 1.0),
        (2, "a", 5.0),
        (3, "b", 2.0),
    ]


def test_price_outlier_tops_standard_but_not_robust_leaderboard(spark):
    ticks_df = ticks(
        spark,
        series("misprinted", [100.0] * 14 + [1000.0]),
        series("rising", range(100, 115)),
    )
    assert board(build_leaderboards(price_series(ticks_df)), "gainers") == [
        "misprinted",
        "rising",
    ]
    assert board(build_robust_leaderboards(ticks_df, at(420)), "gainers") == [
        "rising",
        "misprinted",
    ]
