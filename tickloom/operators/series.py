"""Window functions over keyed series that avoid processing a whole series in one task.

``Window.partitionBy(key)`` sorts all rows of a key on one core, so a hot key becomes a straggler. This module splits a
series into consecutive blocks, windows them in parallel, and exchanges only the data needed across block boundaries:

* row frames: the few rows at each block boundary are recomputed in a second window (``Series.with_neighbours``);
* running totals: each block is aggregated to one row, and preceding totals are joined back (``Series.with_totals``);
* time range frames: rows near a boundary are replicated to the blocks that need them (``with_time_frames``).

The results are identical to those of a window over the whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.functions.time import floor_micros, micros
from tickloom.operators.joins import join_null_safe
from tickloom.operators.tasks import repartition_by_row_count

BLOCK = "_block"

_NULL_BLOCK_ID = -(2**63)

Derive = Callable[[DataFrame, WindowSpec], DataFrame]
"""Callback that adds columns using the series' ordered window. It must preserve all existing rows and columns."""


class CumulativeAggregate(NamedTuple):
    """An aggregate from the start of a series up to the row offset ``end``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    end: int


def _add_null_safe(first: Column, second: Column) -> Column:
    return F.coalesce(first, F.lit(0)) + F.coalesce(second, F.lit(0))


def running_sum(value: Column, *, inclusive: bool = True) -> CumulativeAggregate:
    """Define a running sum that includes the current row if ``inclusive``. An empty frame yields 0."""
    return CumulativeAggregate(value, F.sum, _add_null_safe, 0 if inclusive else -1)


def running_max(value: Column, *, inclusive: bool = True) -> CumulativeAggregate:
    """Define a running maximum that includes the current row if ``inclusive``. An empty frame yields null."""
    return CumulativeAggregate(value, F.max, F.greatest, 0 if inclusive else -1)


def series_sum(value: Column) -> CumulativeAggregate:
    """Define a sum over the whole series."""
    return CumulativeAggregate(value, F.sum, _add_null_safe, Window.unboundedFollowing)


def series_row_number() -> CumulativeAggregate:
    """Define a 1-based row number within the series."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class Series:
    """Rows grouped into one series per value of ``keys``, each sorted ascending by ``order`` with nulls first.

    Rows that tie on ``keys`` and ``order`` must be exact duplicates. If ``rows`` has a ``BLOCK`` column, it must be
    non-decreasing within a series; otherwise each series is a single block. Keys may be null unless there are blocks
    and ``few_blocks`` is false. Set ``few_blocks`` only if one row per block is small enough to broadcast.
    ``row_count`` is the row count used to size the partitions, or 0 if partitioning was left to Spark.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    few_blocks: bool = False
    row_count: int = 0

    @classmethod
    def whole(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
    ) -> Series:
        """Keep each series in a single block, with partitions sized for ``row_count`` total rows."""
        return cls(
            repartition_by_row_count(df, keys, row_count),
            keys,
            order,
            row_count=row_count,
        )

    @classmethod
    def in_blocks(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        block_id: Column,
        row_count: int = 0,
    ) -> Series:
        """Split each series by the integer ``block_id``, with partitions sized for ``row_count`` total rows."""
        # Joining on a nullable block ID would add a null filter to only one side and prevent shuffle reuse.
        block_id = F.coalesce(block_id, F.lit(_NULL_BLOCK_ID))
        repartitioned = repartition_by_row_count(df, [*keys, block_id], row_count)
        return cls(
            repartitioned.withColumn(BLOCK, block_id), keys, order, row_count=row_count
        )

    @classmethod
    def by_time(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        width: timedelta,
        row_count: int = 0,
    ) -> Series:
        """Split each series into time blocks of ``width``. The first ``order`` column must be a timestamp."""
        return cls.in_blocks(
            df, keys, order, floor_micros(F.unix_micros(order[0]), width), row_count
        )

    @property
    def is_cut(self) -> bool:
        """Whether a series can span multiple blocks."""
        return BLOCK in self.rows.columns

    @property
    def block_window(self) -> WindowSpec:
        """The ordered window over one block."""
        return Window.partitionBy(*self._block_keys).orderBy(*self.order)

    @property
    def _block_keys(self) -> list[str]:
        return [*self.keys, BLOCK] if self.is_cut else [*self.keys]

    def to_frame(self) -> DataFrame:
        """Return the underlying DataFrame without the ``BLOCK`` column."""
        return self.rows.drop(BLOCK)

    def with_rows(self, df: DataFrame) -> Series:
        """Wrap ``df`` with the same keys, order and blocks. It must be derived from this series' rows."""
        return replace(self, rows=df)

    def with_columns(self, **columns: Column) -> Series:
        """Add columns that are computed row by row, or over ``block_window``."""
        return self.with_rows(self.rows.withColumns(columns))

    def split_by(self, column: str) -> Series:
        """Add ``column`` to the series keys, preserving the existing blocks and partitioning."""
        return replace(
            self,
            keys=[*self.keys, column],
            order=[name for name in self.order if name != column],
        )

    def through(self, transform: Callable[[Series], DataFrame]) -> Series:
        """Apply ``transform`` and restore the original blocks. It must pass through any columns it does not use."""
        if not self.is_cut:
            return self.with_rows(transform(self))
        df = transform(self.with_columns(_home=F.col(BLOCK))).withColumnRenamed(
            "_home", BLOCK
        )
        return self.with_rows(
            repartition_by_row_count(df, self._block_keys, self.row_count)
        )

    def with_ties_merged(self, **aggregates: Column) -> Series:
        """Aggregate rows that tie on ``order``. There must be few ties, because this shares the window shuffle."""
        repartitioned = self.rows.repartition(*self._block_keys)
        return self.with_rows(
            repartitioned.groupBy(*self._block_keys, *self.order).agg(
                *alias_columns(aggregates)
            )
        )

    def with_carry(
        self,
        summary: Mapping[str, Column],
        carry: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> Series:
        """Propagate values across the blocks of a split series.

        Each block is aggregated to one row using ``summary``. ``carry`` computes columns over a window of each
        series' summaries, and those columns are joined back to every row of the corresponding block.
        """
        keys = self._block_keys
        summaries = self.rows.groupBy(*keys).agg(*alias_columns(summary))
        carry_df = summaries.select(
            *keys, *alias_columns(carry(Window.partitionBy(*self.keys).orderBy(BLOCK)))
        )
        if self.few_blocks:
            return self.with_rows(
                join_null_safe(self.rows, F.broadcast(carry_df), keys)
            )
        return self.with_rows(self.rows.join(carry_df.hint("shuffle_hash"), keys))

    def with_totals(self, **totals: CumulativeAggregate) -> Series:
        """Add a column for each cumulative aggregate, computed across all blocks of the series."""
        carry_cols = {name: f"_carried_{name}" for name in totals}

        def aggregate_across_blocks(window: WindowSpec) -> dict[str, Column]:
            return {
                carry_cols[name]: total.aggregate(F.col(name)).over(
                    _cumulative_frame(window, total.end if total.end > 0 else -1)
                )
                for name, total in totals.items()
            }

        def finalize_total(name: str, total: CumulativeAggregate) -> Column:
            within_block = total.aggregate(total.value).over(
                _cumulative_frame(self.block_window, total.end)
            )
            if not self.is_cut:
                return total.combine(within_block, F.lit(None))
            return total.combine(
                F.col(carry_cols[name]), F.lit(None) if total.end > 0 else within_block
            )

        summary = {name: total.aggregate(total.value) for name, total in totals.items()}
        df = (
            self.with_carry(summary, aggregate_across_blocks).rows
            if self.is_cut
            else self.rows
        )
        columns = {name: finalize_total(name, total) for name, total in totals.items()}
        return self.with_rows(df.withColumns(columns).drop(*carry_cols.values()))

    def numbered(self) -> DataFrame:
        """Return the rows with their 1-based row number within the series as ``place``."""
        return self.with_totals(place=series_row_number()).to_frame()

    def with_neighbours(
        self,
        derive: Derive,
        *,
        before: int = 0,
        after: int = 0,
        lead_in: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``derive``, which may read at most ``before`` preceding and ``after`` following rows.

        For a split series, ``lead_in`` can supply earlier rows that are used for lookback but not returned. They need
        only the keys, the columns that ``derive`` looks back at, and an ``age`` that is lowest for the latest row.
        """
        window = self.block_window
        if not self.is_cut:
            if lead_in is not None:
                raise ValueError("Only a series in blocks can have a lead-in")
            return derive(self.rows, window)

        def is_in_last_n(n: int) -> Column:
            return F.lead(BLOCK, n).over(window).isNull() if n else F.lit(False)

        reach = before + after
        markers = {
            "_place": F.row_number().over(window),
            "_cut_short": is_in_last_n(after),
            "_tail": is_in_last_n(reach),
        }
        marked = self.rows.withColumns(markers)
        lacks_neighbours = (F.col("_place") <= before) | F.col("_cut_short")
        interior = derive(marked, window).where(~lacks_neighbours)

        # Frames that cross a block boundary can be recomputed from just the first and last rows of each block.
        boundary = marked.where((F.col("_place") <= reach) | F.col("_tail"))
        if lead_in is not None:
            # Lead-in rows have a null block ID, so they sort first.
            boundary = boundary.unionByName(
                lead_in.withColumn("_place", -F.col("age")).drop("age"),
                allowMissingColumns=True,
            )
            lacks_neighbours &= F.col(BLOCK).isNotNull()
        recomputed = derive(
            boundary, Window.partitionBy(*self.keys).orderBy(BLOCK, "_place")
        ).where(lacks_neighbours)
        return interior.unionByName(recomputed).drop(BLOCK, *markers)


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def with_time_frames(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    derive: Derive,
    *,
    reach: Sequence[timedelta],
    width: timedelta,
    row_count: int = 0,
) -> DataFrame:
    """Apply ``derive`` over bounded time ranges, using blocks of ``width`` and a single shuffle.

    ``reach`` lists the frame bounds as offsets from the current row, e.g. ``[-MINUTE]`` for the preceding minute.
    No frame may be longer than ``width``. The window is ordered by epoch microseconds, so it supports range frames.
    If ``row_count`` is given, partitions are sized for that many total rows.
    """
    epoch_micros = F.unix_micros(time_col)
    source_block = floor_micros(epoch_micros, width)
    target_blocks = F.array_distinct(
        F.array(
            source_block,
            *(floor_micros(epoch_micros - micros(bound), width) for bound in reach),
        )
    )
    window = Window.partitionBy(*keys, BLOCK).orderBy("_moment")
    replicated = df.select(
        "*", F.explode(target_blocks).alias(BLOCK), epoch_micros.alias("_moment")
    )
    repartitioned = repartition_by_row_count(replicated, [*keys, BLOCK], row_count)
    return (
        derive(repartitioned, window)
        .where(F.col(BLOCK) == source_block)
        .drop(BLOCK, "_moment")
    )
