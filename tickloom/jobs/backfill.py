"""Backfill metrics for multiple scheduled cycles in one batch."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.time import utc_date
from tickloom.market.cycles import compute_first_seen_metrics, compute_cycle_metrics
from tickloom.market.ticks import LOOKBACK
from tickloom.sources.outputs import DATE_COLUMN, read_written_table
from tickloom.sources.versioned import VersionedTable


def append_cycles(
    ticks: DataFrame, cycles: DataFrame, path: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Append each cycle's metrics, including overlaps, to the Parquet table at ``path`` and return the table."""
    metrics = compute_cycle_metrics(ticks, cycles, lookback)
    metrics.withColumn(DATE_COLUMN, utc_date("timestamp")).write.parquet(
        path, "append", DATE_COLUMN
    )
    return read_written_table(metrics, path)


def load_cycles_idempotently(
    ticks: DataFrame, cycles: DataFrame, path: str, lookback: timedelta = LOOKBACK
) -> VersionedTable:
    """Insert metrics only for new ``(id, timestamp)`` keys, so reloading a cycle is a no-op."""
    table = VersionedTable(
        ticks.sparkSession, path, key=["id", "timestamp"], time="timestamp"
    )
    table.insert_new(compute_first_seen_metrics(ticks, cycles, lookback))
    return table
