"""Blockwise window functions must exactly match a single window over the whole series."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import at, make_df, collect_sorted
from tickloom.functions.time import HOUR, MINUTE, micros
from tickloom.operators.joins import join_intervals
from tickloom.operators.series import (
    Series,
    series_row_number,
    running_max,
    running_sum,
    series_sum,
    with_time_frames,
)
from tickloom.operators.smoothing import DecayedSum, with_decayed_sums
from tickloom.operators.throttle import throttle

SCHEMA = "key string, time timestamp, value double"


def make_irregular_series() -> list[tuple]:
    """Generate series with zero to dozens of rows per hour and unique timestamps per key."""
    rng, rows = random.Random(1), []
    for key, length in {"long": 400, "short": 3, "single": 1}.items():
        second = 0
        for _ in range(length):
            second += rng.choice([1, 30, 30, 30, 60, 420, 3_600, 9_000])
            rows.append((key, at(second), float(rng.randrange(100))))
    return rows


def with_context(rows, window):
    return rows.withColumns(
        {
            "earlier": F.lag("value", 7).over(window),
            "later": F.lead("value", 2).over(window),
            "near": F.sum("value").over(window.rowsBetween(-3, 1)),
        }
    )


def in_blocks(series):
    value = F.col("value")
    totals = {
        "place": series_row_number(),
        "so_far": running_sum(value),
        "total": series_sum(value),
    }
    totals["peak"] = running_max(value, inclusive=False)
    return series.with_totals(**totals).with_neighbours(with_context, before=7, after=2)


def single_window_reference(rows):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("time", "value"))
    numbered_df = rows.withColumn("place", row_number.cast("long"))
    window = Window.partitionBy("key").orderBy("place")
    start = Window.unboundedPreceding
    totals = {
        "so_far": F.coalesce(
            F.sum("value").over(window.rowsBetween(start, 0)), F.lit(0.0)
        ),
        "total": F.sum("value").over(Window.partitionBy("key")),
        "peak": F.max("value").over(window.rowsBetween(start, -1)),
    }
    return with_context(numbered_df.withColumns(totals), window)


@pytest.mark.parametrize("width", [MINUTE, HOUR, 1_000 * HOUR])
def test_time_blocks_match_single_window(spark, width):
    df = make_df(spark, SCHEMA, make_irregular_series())
    assert_same_rows(
        in_blocks(Series.by_time(df, ["key"], ["time"], width)),
        single_window_reference(df),
        tolerance=0,
    )


def test_range_frames_span_block_boundaries(spark):
    def with_sum(rows, window):
        return rows.withColumn(
            "near",
            F.sum("value").over(window.rangeBetween(-micros(HOUR), micros(MINUTE))),
        )

    df = make_df(spark, SCHEMA, make_irregular_series())
    result_df = with_time_frames(
        df, ["key"], "time", with_sum, reach=[-HOUR, MINUTE], width=HOUR
    )
    assert_same_rows(
        result_df,
        with_sum(df, Window.partitionBy("key").orderBy(F.unix_micros("time"))),
        tolerance=0,
    )


@pytest.mark.parametrize("decay", [1e-6, 0.01, 0.5, 0.99])
def test_decayed_sums_match_recurrence(spark, decay):
    rows = make_irregular_series()
    levels = {}
    expected = []
    for key, time, value in rows:
        levels[key] = decay * levels.get(key, 0.0) + value
        expected.append((key, time, value, levels[key]))
    series = Series.by_time(make_df(spark, SCHEMA, rows), ["key"], ["time"], 4 * HOUR)
    numbered_df = series.with_totals(place=series_row_number()).to_frame()
    result_df = with_decayed_sums(
        numbered_df,
        ["key"],
        "place",
        {"level": DecayedSum(F.col("value"), decay)},
        block_rows=1,
    )
    assert_same_rows(
        result_df.drop("place"),
        make_df(spark, f"{SCHEMA}, level double", expected),
        tolerance=1e-12,
    )


def test_decayed_sums_retain_terms_until_double_underflow(spark):
    df = make_df(
        spark,
        "key string, place int",
        [("a", row_number) for row_number in range(1, 991)],
    )
    impulse = (F.col("place") == 1).cast("double")
    sums = {"fast": DecayedSum(impulse, 0.01), "slow": DecayedSum(impulse, 0.5)}
    _, fast, slow = zip(
        *collect_sorted(with_decayed_sums(df, ["key"], "place", sums), "place", *sums)
    )
    assert fast[:148] == pytest.approx(
        [0.01**age for age in range(148)], rel=1e-12, abs=0
    )
    assert slow == pytest.approx([0.5**age for age in range(990)], rel=1e-12, abs=0)


@pytest.mark.parametrize("pause", [MINUTE, 7 * MINUTE, 3 * HOUR])
def test_throttle_matches_sequential_reference_across_hours(spark, pause):
    rows = make_irregular_series() + [
        ("steady", at(second), 0.0) for second in range(0, 20_000, 13)
    ]
    last_emitted, expected = {}, []
    for key, time, _ in rows:
        if key not in last_emitted or time - last_emitted[key] >= pause:
            last_emitted[key] = time
            expected.append((key, time))
    assert collect_sorted(
        throttle(make_df(spark, SCHEMA, rows), ["key"], "time", pause)
    ) == sorted(expected)


def test_interval_join_includes_both_bounds(spark):
    rows = make_irregular_series()
    spans = [
        (time, time + timedelta(seconds=length))
        for _, time, _ in rows[::40]
        for length in (0, 30, 20_000)
    ]
    intervals = make_df(spark, "first timestamp, last timestamp", spans)
    result_df = join_intervals(
        make_df(spark, SCHEMA, rows),
        intervals,
        "time",
        (F.col("first"), F.col("last")),
        HOUR,
    )
    assert collect_sorted(result_df) == sorted(
        row + span for row in rows for span in spans if span[0] <= row[1] <= span[1]
    )
