"""Queries over the full tick history: metrics, coin metadata, data quality and table maintenance."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feed.wire import PRICE_FIELDS, extract_ticks
from tickloom.functions.time import utc_date
from tickloom.jobs import curation, maintenance
from tickloom.jobs.restatement import MetricHistory
from tickloom.market import catalog, quality, repairs
from tickloom.market.metrics import (
    CHANGES,
    MOVING_STATS,
    MetricsConfig,
    compute_metric_history,
    audit_change_spans,
)
from tickloom.market.ticks import get_price_points
from tickloom.sources.dataset import read_table
from tickloom.sources.workspace import generate_temp_path

RETENTION_CUTOFF = datetime(2025, 3, 5, tzinfo=UTC)


def price_changes_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent changes over 2 and 10 rows for every historical tick."""
    return compute_metric_history(
        read_table(spark, data_dir, "ticks"), MetricsConfig(CHANGES)
    )


def moving_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both moving averages and rolling volatility for every historical tick."""
    return compute_metric_history(
        read_table(spark, data_dir, "ticks"), MetricsConfig(MOVING_STATS)
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each coin, with all columns."""
    return catalog.get_latest_ticks(read_table(spark, data_dir, "ticks"))


def symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's ticker symbols with their validity periods."""
    return catalog.build_symbol_history(read_table(spark, data_dir, "ticks"))


def coin_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all coins, when they were seen, and which coin each shared ticker resolves to."""
    return catalog.build_coin_directory(read_table(spark, data_dir, "ticks"))


def tick_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the tick table by day."""
    return quality.profile_daily_quality(read_table(spark, data_dir, "ticks"))


def tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks by coin and timestamp, flagging conflicting prices."""
    return quality.deduplicate_ticks(read_table(spark, data_dir, "ticks"))


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each coin's time series, where row-based changes span more than their nominal interval."""
    return quality.detect_gaps(read_table(spark, data_dir, "ticks"))


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale quotes that the provider kept serving long after their last update."""
    return quality.detect_stale_quotes(read_table(spark, data_dir, "ticks"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated price outliers that would otherwise top a leaderboard."""
    return quality.detect_price_spikes(read_table(spark, data_dir, "ticks"))


def change_span_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the actual time spanned by each coin's row-based five-minute change."""
    return audit_change_spans(read_table(spark, data_dir, "ticks"))


def repaired_tick_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored ticks that were stamped in local time, with their corrected UTC timestamps."""
    return repairs.repair_local_timestamps(read_table(spark, data_dir, "ticks"))


def id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of a coin's id, which split its time series."""
    return repairs.find_id_variants(read_table(spark, data_dir, "ticks"))


def curated_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the tick table for metrics and return each curated or quarantined tick with its validation verdict."""
    tables = curation.curate(
        read_table(spark, data_dir, "ticks"), generate_temp_path(spark, "curated")
    )
    rejected = curation.with_normalized_key(tables.quarantine).select(
        "time", "coin", "price", "verdict"
    )
    return tables.ticks.select(
        "timestamp", "id", "price", F.lit("kept").alias("verdict")
    ).union(rejected)


def tick_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact ticks into a typed, date-partitioned table and summarize it and its quarantine by date and coin."""
    tables = maintenance.compact(
        read_table(spark, data_dir, "ticks"), generate_temp_path(spark, "compact")
    )
    combined_df = tables.ticks.unionByName(
        tables.quarantine.drop("timestamp"), allowMissingColumns=True
    )
    return combined_df.groupBy(utc_date("timestamp").alias("tick_date"), "id").agg(
        F.count("*").alias("tick_count"),
        F.count("price").alias("priced_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def tick_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Downsample history before ``cutoff`` to one tick per coin and hour, and return the resulting table."""
    ticks = read_table(spark, data_dir, "ticks")
    return maintenance.apply_retention(
        ticks, cutoff, generate_temp_path(spark, "retained")
    )


def tick_backlog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored ticks into a keyed price table, upsert replayed and new topic messages, and return the table."""
    table = maintenance.price_table(spark, generate_temp_path(spark, "prices"))
    maintenance.load_prices(table, read_table(spark, data_dir, "ticks"))
    maintenance.upsert_prices(table, read_table(spark, data_dir, "topic_messages"))
    return table.read()


def late_tick_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price change history rows inserted or updated by the topic's new and late-arriving ticks."""
    history = MetricHistory(
        spark, generate_temp_path(spark, "changes"), MetricsConfig(CHANGES)
    )
    history.update(get_price_points(read_table(spark, data_dir, "ticks")))
    upserted_df = history.update(
        get_price_points(
            extract_ticks(read_table(spark, data_dir, "topic_messages"), PRICE_FIELDS)
        )
    )
    return upserted_df.select("id", "timestamp", "status", "price", *CHANGES)
