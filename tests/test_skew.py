"""Splitting hot keys must balance the load without changing results, even when failed tasks are retried."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import at, fail_first_task_attempt, make_df, collect_sorted
from tests.test_series import (
    SCHEMA,
    in_blocks,
    single_window_reference,
    make_irregular_series,
)
from tickloom.operators.medians import flagged_median, with_median_flag
from tickloom.operators.series import BLOCK
from tickloom.operators.skew import join_salted, apply_per_series

pytestmark = pytest.mark.usefixtures("small_series_are_hot")


def make_skewed_rows() -> list[tuple]:
    """Generate rows where a third share a null key and timestamp, a third are duplicates, and some values are null."""
    null_key_rows = [
        (None, at(5), float(index % 90) if index % 11 else None) for index in range(400)
    ]
    return [
        *make_irregular_series(),
        *null_key_rows,
        *[("long", at(40_000), 7.0)] * 400,
    ]


def test_split_hot_series_match_single_window(spark):
    df = make_df(spark, SCHEMA, make_skewed_rows())
    assert_same_rows(
        apply_per_series(df, ["key"], ["time", "value"], in_blocks),
        single_window_reference(df),
        tolerance=0,
    )


def test_task_retries_do_not_drop_or_duplicate_hot_series_rows(spark):
    df = make_df(spark, SCHEMA, make_skewed_rows())
    result_df = apply_per_series(
        fail_first_task_attempt(df), ["key"], ["time", "value"], in_blocks
    )
    assert_same_rows(result_df, single_window_reference(df), tolerance=0)


def test_hot_timestamps_and_duplicates_are_split_across_blocks(spark):
    def count_block_rows(series):
        return (
            series.rows.groupBy("key", *([BLOCK] if series.is_cut else []))
            .count()
            .select("count")
        )

    rows = make_skewed_rows()
    block_sizes = [
        size
        for (size,) in collect_sorted(
            apply_per_series(
                make_df(spark, SCHEMA, rows),
                ["key"],
                ["time", "value"],
                count_block_rows,
            )
        )
    ]
    assert sum(block_sizes) == len(rows)
    assert max(block_sizes) < len(rows) / 10


def test_medians_are_exact_in_hot_groups(spark):
    rows = [row for row in make_skewed_rows() if row[2] is not None]
    flagged_df = with_median_flag(make_df(spark, SCHEMA, rows), ["key"], "value")
    expected = {
        key: median(value for row_key, _, value in rows if row_key == key)
        for key, _, _ in rows
    }
    assert (
        dict(collect_sorted(flagged_df.groupBy("key").agg(flagged_median("value"))))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [
        *["hot"] * 200,
        *[None] * 100,
        *["hot without a match"] * 50,
        "cold",
        "cold without a match",
    ]
    left_df = make_df(spark, "number int, key string", enumerate(keys))
    right_df = make_df(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d")],
    )
    assert_same_rows(
        join_salted(left_df, right_df, "key", spread_by="number", how=how),
        left_df.join(right_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, session_settings):
    left_df = make_df(spark, "number int, key string", enumerate(["hot"] * 1_000))
    right_df = make_df(spark, "key string, label string", [("hot", "a")])
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    partition_sizes = (
        join_salted(left_df, right_df, "key", spread_by="number")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(count for (count,) in collect_sorted(partition_sizes, "count")) < 500
