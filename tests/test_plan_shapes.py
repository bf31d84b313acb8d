"""Plan properties that keep the core queries efficient at scale. Correctness tests miss regressions in these."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.samples import at, envelope, messages, collect_sorted, stamp
from tickloom.jobs.curation import validate_ticks
from tickloom.market.boards import build_leaderboards
from tickloom.market.metrics import with_metrics
from tickloom.market.ticks import get_recent_prices
from tickloom.plans.analytics import END_OF_TICKS
from tickloom.plans.directory import discover_queries
from tickloom.sources.dataset import read_table
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topic import FolderTopic
from tickloom.streaming.ingest import start_ingest
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER


@pytest.fixture
def plan_of(capsys, session_settings):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lookback(spark, small_dataset) -> DataFrame:
    return get_recent_prices(read_table(spark, small_dataset, "ticks"), END_OF_TICKS)


def test_lookback_pushes_down_filter_and_prunes_columns(lookback, plan_of):
    plan = plan_of(lookback)
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(timestamp", plan)
    assert (
        "ReadSchema: struct<timestamp:string,id:string,symbol:string,price:double>"
        in plan
    )


def test_metrics_use_one_shuffle_and_one_window(lookback, plan_of):
    plan = plan_of(with_metrics(lookback))
    assert (plan.count("Exchange"), plan.count("Window [")) == (1, 1)


def test_tick_validation_uses_one_scan_one_shuffle_and_one_sort(
    spark, small_dataset, plan_of
):
    plan = plan_of(validate_ticks(read_table(spark, small_dataset, "ticks")))
    assert "ticks.parquet" in plan
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort [")) == (
        1,
        1,
        1,
    )


def test_leaderboards_apply_partial_group_limit_before_both_shuffles(lookback, plan_of):
    plan = plan_of(build_leaderboards(lookback))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Exchange")
        == 2
    )


@pytest.mark.parametrize(
    "name",
    ["market_cap_page", "watchlist_quotes", "clock_offset_audit", "topic_retries"],
)
def test_json_is_reparsed_only_on_parse_errors(spark, small_dataset, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, small_dataset))
    assert plan.count("from_json") == 2
    assert re.search(
        r"WHEN isnull\(.* ELSE (isnotnull\()?from_json\(StructField\(complete", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "cycle_window_counts",
        "board_follow_through",
        "timed_price_changes",
        "watchlist_correlations",
    ],
)
def test_range_and_pair_joins_stay_equi_joins_with_broadcast_disabled(
    spark, small_dataset, session_settings, plan_of, name
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(discover_queries()[name](spark, small_dataset))
    assert not re.search("CartesianProduct|Broadcast|SinglePartition|Python", plan)


def test_crossovers_compute_averages_once(spark, small_dataset, plan_of):
    plan = plan_of(discover_queries()["average_crossovers"](spark, small_dataset))
    assert "ticks.parquet" not in plan and plan.count("Exchange") <= 3


def test_volatility_blend_fit_does_not_explode_training_rows(
    spark, dataset, plan_of, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_first = dataframe_cls.first
    monkeypatch.setattr(
        dataframe_cls,
        "first",
        lambda df: plans.append(plan_of(df)) or original_first(df),
    )
    discover_queries()["volatility_forecast"](spark, dataset)
    assert 2 < len(plans) <= 8 and not re.search(
        "Generate|hashpartitioning", "".join(plans)
    )


@pytest.mark.parametrize(
    ("by_hour", "skipped", "kept_hours"),
    [
        (False, "tick_date=2025-03-04", [4, 5, 24]),
        (True, "tick_date=2025-03-05/tick_hour=4", [5, 24]),
    ],
    ids=["by date", "by hour"],
)
def test_lookback_prunes_earlier_partitions(
    spark, tmp_path, by_hour, skipped, kept_hours
):
    topic = FolderTopic(f"{tmp_path}/topic")
    table = TickTable(f"{tmp_path}/ticks", by_hour)
    timestamps = ["n/a", *(stamp(3_600 * hour) for hour in (-1, 4, 5, 24))]
    topic.archive(
        messages(
            spark, [envelope([{"id": "alpha"}], timestamp) for timestamp in timestamps]
        )
    )
    start_ingest(
        topic.subscribe(spark), table, f"{tmp_path}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    (pruned_file,) = tmp_path.glob(f"ticks/{skipped}/*.parquet")
    pruned_file.write_bytes(b"corrupted for the test")
    result_df = TickTable(table.path).read(spark, since=at(5.5 * 3_600))
    assert collect_sorted(result_df, "timestamp") == [
        (stamp(3_600 * hour),) for hour in kept_hours
    ]
