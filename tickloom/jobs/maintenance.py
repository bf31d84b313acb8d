"""Compaction, retention and upserts for tick history. Jobs never modify their input and can be rerun if interrupted."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feed.wire import PAGE_SIZE, PRICE_FIELDS, extract_ticks
from tickloom.functions.columns import latest
from tickloom.functions.time import HOUR, floor_time, timestamp_literal, parse_time
from tickloom.market.ticks import (
    PRICE_COLUMNS,
    TICK_ORDER,
    has_string_timestamp,
    filter_identified_ticks,
    readable_ticks,
)
from tickloom.operators.tasks import tasks_sized_for
from tickloom.sources.outputs import replace_table
from tickloom.sources.versioned import VersionedTable
from tickloom.sources.workspace import cached


class CompactedTicks(NamedTuple):
    """The two tables written by ``compact``. Together they contain every input tick."""

    ticks: DataFrame
    quarantine: DataFrame


def compact(ticks: DataFrame, output_dir: str) -> CompactedTicks:
    """Rewrite ticks to ``output_dir/ticks`` with typed timestamps, partitioned by date.

    Ticks with a null or unparseable timestamp go to ``output_dir/quarantine``.
    """
    is_invalid = (
        parse_time(F.col("timestamp")).isNull()
        if has_string_timestamp(ticks)
        else F.isnull("timestamp")
    )
    quarantine = replace_table(ticks.where(is_invalid), output_dir, "quarantine")
    return CompactedTicks(
        replace_table(readable_ticks(ticks), output_dir, "ticks", by_date=True),
        quarantine,
    )


def downsample_history(ticks: DataFrame, cutoff: datetime) -> DataFrame:
    """Downsample ticks before ``cutoff`` to the last one per coin and hour, and keep all ticks from ``cutoff`` on.

    Ticks without a valid timestamp are dropped. ``stands_for`` is the number of original ticks a row represents.
    The result can be downsampled again with a later cutoff.
    """
    weight = (
        F.col("stands_for") if "stands_for" in ticks.columns else F.lit(1).cast("long")
    )
    prices = readable_ticks(ticks.select(*PRICE_COLUMNS, weight.alias("stands_for")))
    is_before_cutoff = F.col("timestamp") < timestamp_literal(cutoff)
    hourly = (
        prices.where(is_before_cutoff)
        .groupBy("id", floor_time("timestamp", HOUR))
        .agg(
            F.max(F.struct(*TICK_ORDER)).alias("last"),
            F.sum("stands_for").alias("stands_for"),
        )
    )
    return prices.where(~is_before_cutoff).unionByName(
        hourly.select("id", "last.*", "stands_for")
    )


def apply_retention(ticks: DataFrame, cutoff: datetime, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir/ticks`` with the downsampled history and return the written table."""
    return replace_table(
        downsample_history(ticks, cutoff), output_dir, "ticks", by_date=True
    )


def price_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the price table, keyed by coin and timestamp. ``action`` records the last operation on each row."""
    return VersionedTable(
        spark,
        path,
        key=["id", "timestamp"],
        time="timestamp",
        counted=True,
        in_key_order=True,
    )


def load_prices(table: VersionedTable, ticks: DataFrame) -> None:
    """Initialize the price table with the highest price per key in ``ticks``. Do nothing if the table exists."""
    if not table.exists():
        prices = (
            filter_identified_ticks(ticks)
            .groupBy(*table.key)
            .agg(F.max("price").alias("price"))
        )
        with tasks_sized_for(ticks.sparkSession, ticks.count()):
            table.write(prices.withColumn("action", F.lit("kept")))


def upsert_prices(table: VersionedTable, messages: DataFrame) -> None:
    """Insert new keys and update changed prices, using the latest by broker time. Nulls never overwrite a price."""
    ticks = filter_identified_ticks(
        extract_ticks(messages, PRICE_FIELDS, keep=["broker_time"])
    )
    incoming = ticks.groupBy(*table.key).agg(
        latest("price", "broker_time").alias("price")
    )

    # An exact tick count would parse the messages twice. One page of coins per message is close enough to size tasks.
    spark = messages.sparkSession
    estimated_ticks = messages.count() * PAGE_SIZE
    with tasks_sized_for(spark, estimated_ticks), cached(incoming):
        stored = table.lookup(incoming).withColumnRenamed("price", "stored_price")
        is_changed = F.col("price").isNotNull() & ~F.col("price").eqNullSafe(
            F.col("stored_price")
        )
        action = F.when(F.col("action").isNull(), "inserted").when(
            is_changed, "updated"
        )
        merged = incoming.join(stored, list(table.key), "left").select(
            *incoming.columns, action.alias("action")
        )
        with tasks_sized_for(spark, estimated_ticks + table.row_count()):
            table.write(merged.where(F.col("action").isNotNull()))
