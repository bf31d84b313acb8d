"""Test the timestamp and numeric column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.samples import make_df, collect_sorted
from tickloom.functions.numbers import correlation, is_finite_positive, percent_change
from tickloom.functions.time import (
    DAY,
    HOUR,
    floor_time,
    format_time,
    timestamp_literal,
    parse_time,
    utc_date,
)

NOON = datetime(2025, 3, 5, 12, tzinfo=UTC)


def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    valid = {
        "2025-03-05 12:00:00": NOON,
        "2025-03-05T12:00:00Z": NOON,
        "2025-03-05T13:30:00+01:30": NOON,
        "2025-03-05 07:00:00-0500": NOON,
        "2025-03-05 14:00:00+02": NOON,
        "2025-03-05 12:00:00.25": NOON.replace(microsecond=250_000),
        "2024-02-29 12:00:00": NOON.replace(2024, 2, 29),
        # This hour falls in a DST gap in the test session's time zone.
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    }
    invalid = [
        None,
        "",
        "n/a",
        "2025",
        "2025-03-05",
        "12:00:00",
        "now",
        "1741176000",
        "0000-00-00 00:00:00",
    ]
    invalid += [
        "2025-02-29 12:00:00",
        "2025-03-05 24:00:00",
        "2025-03-05 12:61:00",
        "2025-03-05 12:00:00 x",
    ]
    df = make_df(spark, "text string", [(text,) for text in [*valid, *invalid]])
    assert dict(
        collect_sorted(df.withColumn("time", parse_time(F.col("text"))))
    ) == valid | dict.fromkeys(invalid)


def test_timestamps_are_truncated_and_formatted_in_utc(spark):
    timestamp = timestamp_literal(datetime(2025, 3, 5, 0, 59, 59, 999_999))
    actual_df = spark.range(1).select(
        format_time(timestamp).alias("text"),
        utc_date(timestamp).alias("date"),
        floor_time(timestamp, HOUR).alias("hour"),
        floor_time(timestamp_literal(datetime(1969, 12, 31, 23)), DAY).alias("day"),
    )
    midnight = NOON.replace(hour=0)
    before_epoch = datetime(1969, 12, 31, tzinfo=UTC)
    assert collect_sorted(actual_df) == [
        ("2025-03-05 00:59:59", date(2025, 3, 5), midnight, before_epoch)
    ]


@pytest.mark.parametrize(
    ("price", "base", "change"),
    [
        (105.0, 102.0, 2.94),
        (801.0, 800.0, 0.13),
        (799.0, 800.0, -0.13),
        (0.0, 5.0, -100.0),
        (1.0, 0.0, None),
    ],
)
def test_percent_change_rounds_half_away_from_zero(spark, price, base, change):
    assert (
        spark.range(1).select(percent_change(F.lit(price), F.lit(base))).first()[0]
        == change
    )


def test_percent_change_matches_builtin_round_at_rounding_boundaries(spark):
    base, step = F.lit(1000.0), F.col("id") - 100_000
    multipliers = F.explode(F.lit([1 - 1e-15, 1.0, 1 + 1e-15, 1e9, 1e300]))
    df = spark.range(200_000).withColumn("nudge", multipliers)
    price = (base + step / 100) * F.col("nudge")
    actual = percent_change(price, base)
    expected = F.round((price - base) / base * 100, 2)
    assert df.where(actual.cast("string") != expected.cast("string")).isEmpty()


def test_is_finite_positive_accepts_only_finite_values_above_zero(spark):
    values = [1e-300, 0.0, -1.0, None, float("inf"), float("nan")]
    assert collect_sorted(
        make_df(spark, "x double", [(value,) for value in values]).where(
            is_finite_positive("x")
        )
    ) == [(1e-300,)]


def test_correlation_is_null_for_constant_column(spark):
    df = make_df(
        spark,
        "x double, y double, z double",
        [(0.1, 1.0, -2.0), (0.1, 2.0, -4.0), (0.1, 4.0, -8.0)],
    )
    assert tuple(df.select(correlation("x", "y"), correlation("y", "z")).first()) == (
        None,
        pytest.approx(-1),
    )
