"""Throttle events by enforcing a minimum interval between emitted events.

Throttling is sequential, but each hourly bucket has only a few candidates for its first emitted event: those within one
interval of the start of the hour, and the next event after them. The last emitted event is computed for each candidate.
A sequential scan of these (first, last) pairs selects each hour's actual start, and the hours are then throttled in
parallel.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.time import HOUR, floor_micros, micros
from tickloom.operators.walks import flat_map_sorted_groups


def throttle(
    events: DataFrame, keys: Sequence[str], time_col: str, min_interval: timedelta
) -> DataFrame:
    """Return the ``keys`` and ``time_col`` of events at least ``min_interval`` after the last emitted event.

    The first event for each key is always emitted. Dropped events do not reset the interval.
    """
    interval_micros = micros(min_interval)
    event_micros = F.unix_micros(time_col)
    event_times = F.col("_times")
    first_time = F.col("_first")
    hourly_df = events.groupBy(
        *keys, floor_micros(event_micros, HOUR).alias("_hour")
    ).agg(F.sort_array(F.collect_set(event_micros)).alias("_times"))

    def append_if_allowed(acc: Column, ts: Column) -> Column:
        return F.when(
            ts >= F.element_at(acc, -1) + interval_micros, F.array_append(acc, ts)
        ).otherwise(acc)

    def select_starts(candidates: Iterator[tuple[int, int]]) -> Iterator[tuple[int]]:
        next_allowed_time = -math.inf
        for start, end in candidates:
            if start >= next_allowed_time:
                next_allowed_time = end + interval_micros
                yield (start,)

    emitted_times = F.aggregate(event_times, F.array(first_time), append_if_allowed)
    candidate_starts = F.slice(
        event_times,
        1,
        F.size(F.filter(event_times, lambda ts: ts < F.col("_hour") + interval_micros))
        + 1,
    )
    candidates_df = hourly_df.withColumn(
        "_first", F.explode(candidate_starts)
    ).withColumn("_last", F.element_at(emitted_times, -1))
    starts_df = flat_map_sorted_groups(
        candidates_df, keys, ["_first", "_last"], select_starts, "_first bigint"
    )
    joined_df = hourly_df.join(
        starts_df.withColumn("_hour", floor_micros(first_time, HOUR)), [*keys, "_hour"]
    )
    return joined_df.select(*keys, F.explode(emitted_times).alias(time_col)).withColumn(
        time_col, F.timestamp_micros(time_col)
    )
