"""Exponential smoothing using built-in window functions.

The recurrence ``level = decay * previous level + term`` can be rewritten as a running sum: divide the term of row ``k``
by ``decay ** k``, sum, and multiply back. That divisor quickly underflows a double, so a series is summed in chunks,
each adding the decayed carry-over from earlier chunks. After two maximum-length chunks a term's weight is effectively
zero in double precision, so a long series can also be split into blocks that overlap by that many rows.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import sum_columns
from tickloom.operators.tasks import repartition_by_row_count

# Minimum weight of a term after decaying for one chunk. Its square is close to the smallest positive double.
_MIN_DECAY_WEIGHT = 1e-150

_MIN_BLOCK_ROWS = 100_000


class DecayedSum(NamedTuple):
    """The recurrence ``level = decay * previous level + term``, with an initial level of 0.

    ``term`` must not be null, and ``decay`` must be strictly between 0 and 1.
    """

    term: Column
    decay: float

    @property
    def stretch_rows(self) -> int:
        """The maximum chunk length, in rows, that can be computed as one running sum without underflow."""
        return max(math.floor(math.log(_MIN_DECAY_WEIGHT, self.decay)), 1)


def with_decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    sums: Mapping[str, DecayedSum],
    block_rows: int = _MIN_BLOCK_ROWS,
    row_count: int = 0,
) -> DataFrame:
    """Add a column for each decayed sum. ``row_number_col`` must number each series from 1 without gaps.

    If ``row_count`` is given, partitions are sized for that many total rows.
    """
    chunk_size = min(recurrence.stretch_rows for recurrence in sums.values())
    overlap = 2 * max(recurrence.stretch_rows for recurrence in sums.values())
    index = F.col(row_number_col) - 1
    offset = index % chunk_size

    source_block, last_block = (
        F.floor((index + shift) / max(block_rows, overlap)) for shift in (0, overlap)
    )
    replicated = df.withColumn("_part", F.explode(F.sequence(source_block, last_block)))
    replicated = repartition_by_row_count(replicated, [*keys, "_part"], row_count)
    terms = {name: term / F.pow(decay, offset) for name, (term, decay) in sums.items()}
    scaled = replicated.withColumns({"_stretch": F.floor(index / chunk_size), **terms})

    block_window = Window.partitionBy(*keys, "_part").orderBy("_stretch")
    running_window = (
        Window.partitionBy(*keys, "_part", "_stretch")
        .orderBy(row_number_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def compute_carry(name: str, recurrence: DecayedSum) -> Column:
        lags = range(1, math.ceil(2 * recurrence.stretch_rows / chunk_size) + 1)
        chunk_sums = {
            lag: F.coalesce(
                F.sum(name).over(block_window.rangeBetween(-lag, -lag)), F.lit(0)
            )
            for lag in lags
        }
        chunk_decay = recurrence.decay**chunk_size
        return sum_columns(
            total * chunk_decay * chunk_decay ** (lag - 1)
            for lag, total in chunk_sums.items()
        )

    carry_df = scaled.withColumns(
        {
            f"_left_{name}": compute_carry(name, recurrence)
            for name, recurrence in sums.items()
        }
    )
    levels = {
        name: (F.col(f"_left_{name}") + F.sum(name).over(running_window))
        * F.pow(decay, offset)
        for name, (_, decay) in sums.items()
    }
    return (
        carry_df.withColumns(levels)
        .where(F.col("_part") == source_block)
        .select(*df.columns, *sums)
    )
