"""Queries that backfill and audit the full recorded schedule of analytics cycles."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import backfill
from tickloom.market import cycles
from tickloom.sources.dataset import read_table
from tickloom.sources.workspace import generate_temp_path


def scheduled_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all scheduled cycles and return the metrics table, including duplicates from overlapping lookbacks."""
    return backfill.append_cycles(
        *_read_ticks_and_cycles(spark, data_dir), generate_temp_path(spark, "metrics")
    )


def metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all cycles idempotently and return the metrics table, with one row per coin and timestamp."""
    return backfill.load_cycles_idempotently(
        *_read_ticks_and_cycles(spark, data_dir), generate_temp_path(spark, "metrics")
    ).read()


def cycle_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks and coins in each cycle's lookback window and flag skipped cycles."""
    return cycles.compute_lookback_counts(*_read_ticks_and_cycles(spark, data_dir))


def cycle_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks per hour that the schedule misses or appends more than once."""
    return cycles.compute_schedule_coverage(*_read_ticks_and_cycles(spark, data_dir))


def cycle_warmup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the five-minute changes and leaderboard candidates each cycle loses by reading only its lookback window."""
    return cycles.compute_warm_up_losses(*_read_ticks_and_cycles(spark, data_dir))


def lookback_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missed ticks and duplicate rows for lookbacks of 5 to 15 minutes on the recorded schedule."""
    return cycles.evaluate_lookbacks(*_read_ticks_and_cycles(spark, data_dir))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of both leaderboards after each cycle, including stale snapshots."""
    return cycles.build_leaderboard_history(*_read_ticks_and_cycles(spark, data_dir))


def board_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's leaderboard appearance count and longest streak of consecutive cycles."""
    return cycles.compute_board_tenure(*_read_ticks_and_cycles(spark, data_dir))


def board_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each leaderboard entry's forward return over the six minutes after its cycle."""
    return cycles.compute_forward_returns(*_read_ticks_and_cycles(spark, data_dir))


def _read_ticks_and_cycles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ticks"), read_table(
        spark, data_dir, "cycle_runs"
    )
