"""Test every named query against its reference SQL and on empty tables."""

import importlib
import re
from pathlib import Path

import pytest

from tests.ahead import prefetch_results
from tests.compare import assert_same_rows, open_dataset
from tickloom.operators.skew import MIN_HOT_ROWS_SETTING
from tickloom.plans.directory import discover_queries

QUERIES = discover_queries()

# Queries that use a separate code path for skewed keys.
SKEW_AWARE = [
    "analytics_cycle",
    "change_span_audit",
    "coin_beta",
    "coin_directory",
    "comovement_groups",
    "curated_ticks",
    "cycle_warmup_audit",
    "exponential_average",
    "market_breadth",
    "market_dominance",
    "metrics_upsert",
    "moving_stats_history",
    "poller_outages",
    "price_changes_history",
    "republish_ticks",
    "scheduled_cycles",
    "shared_poll_plan",
    "watchlist_correlations",
    "watchlist_leaderboards",
    "watchlist_value_at_risk",
]


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def assert_matches_sql(name: str, future, dataset: str) -> None:
    expected = open_dataset(dataset).sql(get_reference_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(future.result(), expected)


@pytest.fixture(scope="module")
def on_damaged_tables(request, spark, damaged_dataset):
    return prefetch_results(
        request, "name", lambda name: QUERIES[name](spark, damaged_dataset).toArrow()
    )


@pytest.fixture(scope="module")
def on_lopsided_tables(request, spark, lopsided_dataset):
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set(MIN_HOT_ROWS_SETTING, "4")
    return prefetch_results(
        request,
        "name",
        lambda name: QUERIES[name](low_threshold_session, lopsided_dataset).toArrow(),
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dataset):
    return prefetch_results(
        request, "name", lambda name: QUERIES[name](spark, empty_dataset).collect()
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql_on_dirty_data(
    on_damaged_tables, damaged_dataset, name
):
    assert_matches_sql(name, on_damaged_tables[name], damaged_dataset)


@pytest.mark.parametrize("name", SKEW_AWARE)
def test_query_matches_reference_sql_when_hot_keys_are_split(
    on_lopsided_tables, lopsided_dataset, name
):
    assert_matches_sql(name, on_lopsided_tables[name], lopsided_dataset)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != "serving_tables_init"]
)
def test_query_returns_no_rows_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


def test_serving_tables_are_created_without_ticks(spark, empty_dataset):
    columns = QUERIES["serving_tables_init"](spark, empty_dataset).collect()
    assert [column.row_count for column in columns] == [0] * 15
    assert [column.column_name for column in columns if not column.nullable] == [
        "rank",
        "rank",
    ]


def test_every_query_is_documented():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)
