"""Size shuffles by row count to keep per-task memory bounded.

Adaptive query execution (AQE) sizes partitions by compressed bytes. Narrow, repetitive rows compress to about 15 bytes
each but take hundreds in downstream sorts and hash tables, so AQE would assign millions of them to a single task.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from tickloom.sources.workspace import setting

ROWS_PER_TASK_SETTING = "spark.tickloom.rowsPerTask"
"""Session config key for the target number of rows each task sorts or aggregates."""

_DEFAULT_ROWS_PER_TASK = 250_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the session's ``ROWS_PER_TASK_SETTING`` value, or the default if unset."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, targeting at most ``rows_per_task`` rows per partition.

    ``row_count`` is an approximate upper bound on the input size. Downstream windows and aggregations on the same keys
    need no extra shuffle. If one task per core is enough, ``df`` is returned unchanged. A key is never split across
    partitions, so the caller must choose keys that bound the group size.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(row_count / (cores * rows_per_task(spark)))
    return df.repartition(tasks_per_core * cores, *keys) if tasks_per_core > 1 else df


@contextmanager
def tasks_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily size scan and shuffle parallelism for actions on up to about ``row_count`` rows.

    Unlike ``repartition_by_row_count``, this leaves the query plan unchanged, so partial aggregation still reduces hot
    keys before the shuffle. Very small shuffle partitions are still coalesced.
    """
    cores = spark.sparkContext.defaultParallelism
    num_tasks = cores * math.ceil(row_count / (cores * rows_per_task(spark)))
    if num_tasks <= cores:
        yield
        return
    initial_partitions = max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with (
        setting(spark, "spark.sql.files.minPartitionNum", str(num_tasks)),
        setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            str(initial_partitions),
        ),
        setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.minPartitionNum",
            str(num_tasks),
        ),
    ):
        yield
