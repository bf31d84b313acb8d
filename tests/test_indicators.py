"""Test technical indicators on synthetic prices against their recurrence formulas and hand-computed values."""

import math
from itertools import accumulate

import pytest

from tests.samples import at, collect_sorted, series, ticks
from tickloom.market import indicators


def reference_ema(values: list[float], span: int) -> list[float]:
    return list(
        accumulate(values, lambda ema, value: ema + 2 / (span + 1) * (value - ema))
    )


def test_ema_skips_zero_prices_and_breaks_ties_by_price(spark):
    ticks_df = ticks(
        spark,
        series("alpha", [4.0, 0.0, 16.0]),
        series("alpha", [8.0], start=60),
        series(None, [1.0]),
    )
    actual = collect_sorted(indicators.true_ema(ticks_df), "seq", "price", "true_ema")
    assert actual == [
        (1, 4, pytest.approx(4)),
        (2, 8, pytest.approx(6)),
        (3, 16, pytest.approx(11)),
    ]


def test_macd_and_signal_line_match_reference_emas(spark):
    closes = [10.0, 12.0, 11.0, 15.0, 15.0, 9.0]
    macd_line = [
        fast - slow
        for fast, slow in zip(reference_ema(closes, 12), reference_ema(closes, 26))
    ]
    actual = collect_sorted(
        indicators.macd(ticks(spark, series("alpha", closes, step=60))),
        "minute_start",
        "macd",
        "signal",
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(pair) for pair in zip(macd_line, reference_ema(macd_line, 9))
    ]


def test_rsi_is_seeded_with_simple_averages_and_is_50_for_flat_prices(spark):
    ticks_df = ticks(
        spark,
        series("alpha", [10.0, 13.0, 12.0, 10.0], step=60),
        series("flat", [1.0] * 3, step=60),
    )
    assert collect_sorted(
        indicators.rsi(ticks_df, periods=2), "id", "minute_start", "rsi"
    ) == [
        ("alpha", at(120), pytest.approx(75)),
        ("alpha", at(180), pytest.approx(37.5)),
        ("flat", at(120), 50),
    ]


def test_close_on_band_or_after_flat_window_is_not_a_breakout(spark):
    last_closes = {"on": 13.0, "above": 13.5, "below": 8.0}
    varying_series = (
        series(coin, [10.0, 11.0, 12.0, close], step=60)
        for coin, close in last_closes.items()
    )
    ticks_df = ticks(
        spark, *varying_series, series("flat", [1.0, 1.0, 1.0, 9.0], step=60)
    )
    actual = collect_sorted(
        indicators.detect_band_breakouts(ticks_df, closes=3), "id", "z_score", "side"
    )
    assert actual == [("above", 2.5, "upper"), ("below", -3, "lower")]


def test_equal_moving_averages_do_not_trigger_crossover(spark):
    ticks_df = ticks(
        spark, series("alpha", [1, 1, 1, 1, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 1, 9])
    )
    assert collect_sorted(
        indicators.detect_crossovers(ticks_df), "timestamp", "direction"
    ) == [(at(420), "down"), (at(450), "up")]


def test_backtest_applies_each_signal_to_next_period_return(spark):
    ticks_df = ticks(spark, series("alpha", [1.0, 2.0, 8.0, 4.0, 4.0, 5.0], step=60))
    actual = collect_sorted(
        indicators.backtest_crossovers(ticks_df, [(1, 2)]),
        "trade_count",
        "strategy_return",
        "hold_return",
    )
    assert actual == [(2, pytest.approx(math.log(2)), pytest.approx(math.log(5)))]
