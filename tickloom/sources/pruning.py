"""Pruning filters that restrict a scan to the time ranges covered by a batch.

Joining with the batch would find the same rows, but only after a full table scan. Literal bounds enable partition
pruning by date and, within a day, let Parquet skip row groups and pages using their statistics.
"""

import heapq
from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.time import HOUR, floor_micros, micros, utc_date

# Fall back to a full table scan if a batch covers more distinct hours than this.
_MAX_HOURS = 10_000
_MAX_TIME_RANGES = 16


def touched_by(
    batch_df: DataFrame,
    batch_time_col: str,
    time_col: str,
    date_col: str,
    duration: timedelta = timedelta(0),
) -> Column:
    """Build a filter on ``time_col`` and UTC ``date_col`` covering at least ``duration`` from each batch timestamp.

    Null timestamps are kept if the batch contains any. This scans ``batch_df`` eagerly.
    """
    ts = F.unix_micros(batch_time_col)
    hourly_bounds = (
        batch_df.groupBy(floor_micros(ts, HOUR))
        .agg(F.min(ts), F.max(ts))
        .limit(_MAX_HOURS + 1)
        .collect()
    )
    if len(hourly_bounds) > _MAX_HOURS:
        return F.lit(True)

    ranges = sorted(
        (start, end + micros(duration))
        for hour, start, end in hourly_bounds
        if hour is not None
    )
    has_nulls = F.lit(len(ranges) < len(hourly_bounds))
    date_filter = F.col(date_col).isNull() & has_nulls
    time_filter = F.col(time_col).isNull() & has_nulls
    for time_range in _merge_ranges(ranges, _MAX_TIME_RANGES):
        start, end = (F.timestamp_micros(F.lit(bound)) for bound in time_range)
        date_filter |= F.col(date_col).between(utc_date(start), utc_date(end))
        time_filter |= F.col(time_col).between(start, end)
    return date_filter & time_filter


def build_pruning_filter(
    start_times_df: DataFrame, join_key: str, time_col: str, date_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows at or after ``since`` for each ``join_key`` in ``start_times_df``.

    Earlier date partitions are pruned. This scans ``start_times_df`` eagerly.
    """
    (min_micros,) = start_times_df.select(F.min(F.unix_micros("since"))).first()
    lower_bound = F.timestamp_micros(F.lit(min_micros).cast("long"))
    in_range = (F.col(date_col) >= utc_date(lower_bound)) & (
        F.col(time_col) >= lower_bound
    )
    return (
        lambda df: df.where(in_range)
        .join(start_times_df, join_key)
        .where(F.col(time_col) >= F.col("since"))
        .drop("since")
    )


def _merge_ranges(
    ranges: Sequence[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``max_ranges``, splitting only at the widest gaps."""
    if not ranges:
        return []
    split_indices = heapq.nlargest(
        max_ranges - 1,
        range(1, len(ranges)),
        key=lambda i: ranges[i][0] - ranges[i - 1][1],
    )
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise([0, *sorted(split_indices), len(ranges)])
    ]
