"""Queries for an analytics cycle and its stages. ``now`` is a parameter to make results reproducible."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.analytics import (
    ServingTables,
    create_tables,
    describe_tables,
    run_cycle,
)
from tickloom.jobs.chain import run_end_to_end
from tickloom.market import boards, metrics
from tickloom.market.ticks import LOOKBACK, get_recent_prices
from tickloom.operators.joins import join_null_safe
from tickloom.sources.dataset import read_table, stream_table
from tickloom.sources.serving import create_scratch_store
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topic import FolderTopic
from tickloom.sources.workspace import generate_temp_path
from tickloom.streaming.ingest import start_ingest
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER

# Default as-of times: the end of the stored ticks, just after a backlog catch-up, and the end of the API responses.
END_OF_TICKS = datetime(2025, 3, 6, tzinfo=UTC)
AFTER_CATCH_UP = datetime(2025, 3, 6, 0, 4, tzinfo=UTC)
END_OF_RESPONSES = datetime(2025, 3, 7, tzinfo=UTC)


def analytics_cycle(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_TICKS
) -> DataFrame:
    """Run one cycle against an empty store and return the resulting metrics table."""
    store = create_scratch_store(spark)
    if not run_cycle(read_table(spark, data_dir, "ticks"), store, now).row_count:
        create_tables(store)
    return store.read(ServingTables.metrics, split_by="timestamp")


def serving_tables_init(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_TICKS
) -> DataFrame:
    """Initialize an empty store, run a cycle, rerun initialization, and return the tables' columns and sizes."""
    store = create_scratch_store(spark)
    create_tables(store)
    run_cycle(read_table(spark, data_dir, "ticks"), store, now)
    create_tables(store)
    return describe_tables(spark, store)


def metrics_report(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_TICKS
) -> DataFrame:
    """Return the metric rows a cycle prints: the 20 oldest in its lookback window."""
    return metrics.build_metrics_report(_read_recent_prices(spark, data_dir, now))


def top_movers(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_TICKS
) -> DataFrame:
    """Return a cycle's top five gainers and top five losers with their prices and percent changes."""
    ranked = boards.build_leaderboards(_read_recent_prices(spark, data_dir, now))
    return ranked.select(
        "board", "rank", "id", "symbol", "timestamp", "price", "change_5min"
    )


def robust_top_movers(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_TICKS
) -> DataFrame:
    """Rank gainers and losers over five elapsed minutes, using median prices for robustness to a single outlier."""
    return boards.build_robust_leaderboards(read_table(spark, data_dir, "ticks"), now)


def watchlist_leaderboards(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_TICKS
) -> DataFrame:
    """Rank gainers and losers within each poller's watchlist."""
    return boards.build_poller_leaderboards(
        _read_recent_prices(spark, data_dir, now),
        read_table(spark, data_dir, "watchlists"),
    )


def backlog_catch_up(
    spark: SparkSession, data_dir: str, now: datetime = AFTER_CATCH_UP
) -> DataFrame:
    """Ingest the stored ticks and topic backlog into one table and summarize each coin as of the next cycle."""
    work_dir = generate_temp_path(spark, "catch-up")
    table = TickTable(f"{work_dir}/ticks")
    messages, history = (
        stream_table(spark, data_dir, name) for name in ("topic_messages", "ticks")
    )
    start_ingest(
        messages, table, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER, history
    ).awaitTermination()
    return boards.summarize_latest_prices(
        get_recent_prices(table.read(spark, since=now - LOOKBACK), now, until=now)
    )


def responses_to_leaderboards(
    spark: SparkSession, data_dir: str, now: datetime = END_OF_RESPONSES
) -> DataFrame:
    """Publish, ingest and analyse the raw API responses, and return each recent coin with its leaderboard ranks."""
    work_dir = generate_temp_path(spark, "chain")
    store = create_scratch_store(spark)
    topic = FolderTopic(f"{work_dir}/topic")
    table = TickTable(f"{work_dir}/ticks")
    responses = read_table(spark, data_dir, "api_responses")
    if not run_end_to_end(
        responses, topic, table, f"{work_dir}/checkpoint", store, now
    ).row_count:
        create_tables(store)
    coins = boards.summarize_latest_prices(
        get_recent_prices(table.read(spark, since=now - LOOKBACK), now)
    )
    for rank_col, leaderboard_table in {
        "gainer_rank": ServingTables.gainers,
        "loser_rank": ServingTables.losers,
    }.items():
        ranks = store.read(leaderboard_table).select(
            "id", F.col("rank").alias(rank_col)
        )
        coins = join_null_safe(coins, ranks, ["id"], "left")
    return coins


def _read_recent_prices(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    return get_recent_prices(read_table(spark, data_dir, "ticks"), now)
