"""Task count must scale with row count to keep task size bounded, without affecting results."""

from collections import Counter

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import (
    at,
    envelope,
    make_df,
    messages,
    collect_sorted,
    series,
    stamp,
    ticks,
)
from tickloom import schemas
from tickloom.jobs import maintenance
from tickloom.operators.series import BLOCK
from tickloom.operators.skew import apply_per_series
from tickloom.operators.tasks import ROWS_PER_TASK_SETTING
from tickloom.plans.directory import discover_queries
from tickloom.sources.dataset import read_table, get_table_path

TICK_COUNT = 4_500
ROWS_PER_TASK = 200


@pytest.fixture(scope="module")
def many_coins(spark, tmp_path_factory) -> str:
    """Write synthetic ticks: 200 coins in two overlapping cycles, plus a later series too long for one task."""
    dataset_dir = str(tmp_path_factory.mktemp("many_coins"))
    prices = [1.0 + index * 7 % 13 for index in range(500)]
    short_series = [series(f"coin {i}", prices[i : i + 20]) for i in range(200)]
    ticks(
        spark, *short_series, series("long", prices, start=3_600, step=3_600)
    ).write.parquet(get_table_path(dataset_dir, "ticks"))
    make_df(
        spark, schemas.CYCLE_RUN_SCHEMA, [(1, at(300)), (2, at(660))]
    ).write.parquet(get_table_path(dataset_dir, "cycle_runs"))
    return dataset_dir


@pytest.fixture
def in_small_tasks(spark, many_coins, session_settings):
    """Run a query with a low rows-per-task setting and assert that the result matches the default run."""

    def run_query(name: str) -> DataFrame:
        expected = discover_queries()[name](spark, many_coins).toArrow()
        session_settings({ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)})
        actual = discover_queries()[name](spark, many_coins)
        assert_same_rows(actual, expected, tolerance=1e-12)
        return actual

    return run_query


def max_partition_fraction(df: DataFrame, partition_col: Column) -> float:
    row_counts = Counter(
        df.withColumn("part", partition_col).toArrow()["part"].to_pylist()
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.usefixtures("small_series_are_hot")
@pytest.mark.parametrize("name", ["exponential_average", "macd_trend"])
def test_smoothing_uses_more_tasks_than_cores(in_small_tasks, name):
    # Exclude the long series: it fits in one smoothing block, so it runs in a single task.
    short_series = in_small_tasks(name).where(F.col("id") != "long")
    assert max_partition_fraction(short_series, F.spark_partition_id()) < 0.15


@pytest.mark.usefixtures("small_series_are_hot")
def test_oversized_series_is_split_despite_small_share_of_rows(
    spark, many_coins, session_settings
):
    def count_rows_per_block(coin_series):
        return (
            coin_series.rows.groupBy("id", *([BLOCK] if coin_series.is_cut else []))
            .count()
            .select("count")
        )

    session_settings({ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)})
    stored_ticks = read_table(spark, many_coins, "ticks")
    block_sizes = [
        size
        for (size,) in collect_sorted(
            apply_per_series(stored_ticks, ["id"], ["timestamp"], count_rows_per_block)
        )
    ]
    assert sum(block_sizes) == TICK_COUNT
    assert max(block_sizes) <= ROWS_PER_TASK


@pytest.mark.parametrize(
    "name",
    [
        "ohlc_candles",
        "timed_price_changes",
        "resampled_prices",
        "rolling_day_range",
        "approx_chart_points",
    ],
)
def test_chart_queries_use_more_tasks_than_cores(in_small_tasks, name):
    assert max_partition_fraction(in_small_tasks(name), F.spark_partition_id()) < 0.15


def test_cycle_append_uses_more_tasks_than_cores(in_small_tasks):
    assert (
        max_partition_fraction(in_small_tasks("scheduled_cycles"), F.input_file_name())
        < 0.15
    )


def test_metrics_upsert_uses_more_tasks_than_cores(in_small_tasks):
    assert (
        max_partition_fraction(in_small_tasks("metrics_upsert"), F.input_file_name())
        < 0.15
    )


def test_price_load_and_read_use_more_tasks_than_cores(
    spark, many_coins, session_settings, tmp_path
):
    # A few thousand rows are far below the default minimum size, so AQE would coalesce all partitions.
    min_partition_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    session_settings(
        {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK), min_partition_size_key: "1"}
    )
    conf_before = spark.conf.getAll
    table = maintenance.price_table(spark, str(tmp_path))
    maintenance.load_prices(table, read_table(spark, many_coins, "ticks"))
    assert max_partition_fraction(table.read(), F.input_file_name()) < 0.15

    coins = [
        {"id": coin_id, "current_price": 99.0} for coin_id in ("coin 0", "newcomer")
    ]
    maintenance.upsert_prices(table, messages(spark, [envelope(coins, stamp(0))]))
    assert max_partition_fraction(table.read(), F.spark_partition_id()) < 0.15
    action_counts = dict(collect_sorted(table.read().groupBy("action").count()))
    assert action_counts == {"inserted": 1, "updated": 1, "kept": TICK_COUNT - 1}
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("name", ["max_drawdown", "price_spikes"])
def test_window_queries_use_more_tasks_than_cores(spark, in_small_tasks, name):
    result = in_small_tasks(name)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    result.write.format("noop").mode("append").save()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup()
        if job_id not in previous_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        max(stage.numTasks for stage in stages if stage) >= TICK_COUNT / ROWS_PER_TASK
    )
