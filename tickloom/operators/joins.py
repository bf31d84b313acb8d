"""Null-safe joins, and range joins that avoid a nested loop plan."""

import operator
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.time import floor_micros, micros

_SLOT = "_slot"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_intervals(
    df: DataFrame,
    intervals: DataFrame,
    time_col: str,
    bounds: tuple[Column, Column],
    slot: timedelta,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each row to every interval with matching ``keys`` whose inclusive ``bounds`` contain its timestamp.

    Each interval is exploded into the time buckets it overlaps, which turns the range join into an equi-join.
    ``slot`` is the bucket width; a fraction of the typical interval length works well.
    """
    first_slot, last_slot = (
        floor_micros(F.unix_micros(bound), slot) for bound in bounds
    )
    exploded = intervals.withColumn(
        _SLOT, F.explode(F.sequence(first_slot, last_slot, F.lit(micros(slot))))
    )
    bucketed = df.withColumn(_SLOT, floor_micros(F.unix_micros(time_col), slot))
    return (
        join_null_safe(bucketed, exploded, [*keys, _SLOT])
        .where(F.col(time_col).between(*bounds))
        .drop(_SLOT)
    )
