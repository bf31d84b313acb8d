"""Range-partition a table into shards of near-equal byte size by histogram sort, using only built-in functions.

Splitters come from exact counts rather than sampling. Each pass counts the bytes below a set of candidate keys, and
the next refines the intervals where no candidate was within tolerance. These passes read only keys and sizes, and the
full rows are shuffled once. See Solomonik and Kale, "Highly Scalable Parallel Sorting" (2010).
"""

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.sources.workspace import materialize

_NUM_PROBES = 128
_SPREAD_BITS = 24
_RANGE_TOLERANCE = 0.25


class _Splitter(NamedTuple):
    """A range boundary: the last key before it, and the cumulative row count and byte size at that point."""

    last_key: int
    rows: int
    size: int


def shard_documents(
    docs: DataFrame, shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Shard documents in a deterministic pseudo-random order, adding ``size``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus 1 for a separator, so null text has size 1. Identical texts are
    adjacent, and are only split across shards when needed for balance. See ``HistogramSort`` for details.
    """

    def plan_sort(rows: DataFrame, *salt_cols: str) -> HistogramSort:
        salt = F.shiftrightunsigned(F.xxhash64(*salt_cols), 64 - _SPREAD_BITS)
        key = F.shiftleft(F.xxhash64("text"), _SPREAD_BITS).bitwiseOR(salt)
        return HistogramSort(rows, key, F.col("size"), shards, tolerance)

    sized_df = docs.withColumn(
        "size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    )
    plan = plan_sort(sized_df, "doc_id")
    if plan.is_held_by_ties:
        # Duplicate rows need a unique id to break ties. Materialize it so the counts and the shuffle see the same ids.
        plan = plan_sort(
            materialize(sized_df.withColumn("slot", F.monotonically_increasing_id())),
            "doc_id",
            "slot",
        )
    return plan.exchange(ties=[F.col("doc_id"), F.xxhash64("text")])


class HistogramSort:
    """Computes splitters that range-partition ``rows`` by an integer ``key`` into ``shards`` of near-equal ``size``.

    Each splitter is within ``tolerance`` times the mean shard size of its target, or else at the nearest key boundary.
    ``is_held_by_ties`` is true if duplicate keys caused such a miss. Null keys, null sizes and negative sizes are
    treated as 0.

    Shards are subdivided into ranges, one per shuffle partition of the session, so no task sorts a whole shard.
    The cumulative row counts at the splitters give each range its first slot.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Column,
        size: Column,
        shards: int,
        tolerance: float = 0.001,
    ):
        if shards < 1 or tolerance < 0:
            raise ValueError(
                "There must be at least one shard, and the tolerance cannot be negative"
            )
        self._rows = rows
        self._key = F.coalesce(key.cast("long"), F.lit(0)).alias("key")
        key_sizes_df = materialize(
            rows.select(
                self._key, F.greatest(size.cast("long"), F.lit(0)).alias("size")
            )
        )
        ranges_per_shard = math.ceil(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards
        )
        n_ranges = shards * ranges_per_shard
        targets = [(i / shards, tolerance / shards) for i in range(1, shards)]
        targets += [
            (i / n_ranges, _RANGE_TOLERANCE / n_ranges)
            for i in range(n_ranges)
            if i % ranges_per_shard
        ]

        splitters, tied_ids = _find_splitters(key_sizes_df, targets)
        self._shard_starts = [
            0,
            *sorted(splitter.rows for splitter in splitters[: shards - 1]),
        ]
        self._cuts = sorted({splitter for splitter in splitters if splitter.rows})
        self.is_held_by_ties = any(target_id < shards - 1 for target_id in tied_ids)

    def exchange(self, ties: Sequence[Column] = ()) -> DataFrame:
        """Shuffle the rows and add ``shard`` and a contiguous zero-based ``slot``, ordered by key and then ``ties``.

        Duplicate rows get consecutive slots, shards may be empty, and empty input returns no rows. Input columns named
        ``shard`` or ``slot`` are replaced.
        """
        starts = [0, *(splitter.rows for splitter in self._cuts)]
        shards = [bisect_right(self._shard_starts, start) - 1 for start in starts]
        first_slots = [
            start - self._shard_starts[shard] for start, shard in zip(starts, shards)
        ]

        keyed_df = self._rows.select(
            self._key,
            F.struct(F.lit(0), *ties).alias("ties"),
            F.struct("*").alias("row"),
        )
        ranged_df = keyed_df.withColumn(
            "range",
            _count_below([splitter.last_key for splitter in self._cuts], F.col("key")),
        )
        row_offset = (
            F.row_number().over(Window.partitionBy("range").orderBy("key", "ties")) - 1
        )
        return ranged_df.repartitionById(len(starts), F.col("range")).select(
            *(
                F.col("row")[name].alias(name)
                for name in self._rows.columns
                if name.lower() not in ("shard", "slot")
            ),
            F.get(_array_literal(shards), "range").cast("int").alias("shard"),
            (F.get(_array_literal(first_slots), "range") + row_offset).alias("slot"),
        )


def _find_splitters(
    key_sizes_df: DataFrame, targets: Sequence[tuple[float, float]]
) -> tuple[list[_Splitter], set[int]]:
    """Find a splitter for each ``(quantile, tolerance)`` target, both given as fractions of the total bytes.

    Return the splitters and the indices of the targets missed because of duplicate keys.
    """
    min_key, max_key, total_size = key_sizes_df.agg(
        F.min("key"), F.max("key"), F.sum("size")
    ).first()
    splitters = [_Splitter(0, 0, 0)] * len(targets)
    tied_ids = set()
    search_bounds = (
        dict.fromkeys(range(len(targets)), (min_key, max_key)) if total_size else {}
    )
    while search_bounds:
        intervals = set(search_bounds.values())
        probes = {
            low + (high - low) * step // _NUM_PROBES
            for low, high in intervals
            for step in range(_NUM_PROBES + 1)
        }
        probes |= {low - 1 for low, _ in intervals if low > min_key}
        by_bucket = key_sizes_df.groupBy(_count_below(sorted(probes), F.col("key")))
        histogram = sorted(
            by_bucket.agg(
                F.min("key"), F.max("key"), F.count("*"), F.sum("size")
            ).collect()
        )
        _, bucket_mins, bucket_maxes, counts, sizes = zip(*histogram)
        edges = [
            _Splitter(0, 0, 0),
            *map(_Splitter, bucket_maxes, accumulate(counts), accumulate(sizes)),
        ]

        pending_ids = list(search_bounds)
        search_bounds = {}
        for target_id in pending_ids:
            target_size, max_error = (
                fraction * total_size for fraction in targets[target_id]
            )
            bucket = bisect_right(edges, target_size, key=lambda edge: edge.size) - 1
            splitters[target_id] = min(
                edges[bucket : bucket + 2],
                key=lambda edge: abs(edge.size - target_size),
            )
            if abs(splitters[target_id].size - target_size) <= max_error:
                continue
            if bucket_mins[bucket] < bucket_maxes[bucket]:
                search_bounds[target_id] = bucket_mins[bucket], bucket_maxes[bucket]
            elif counts[bucket] > 1:
                tied_ids.add(target_id)
    return splitters, tied_ids


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array that appears in the query plan as a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def _count_below(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the values less than ``key`` by binary search. ``sorted_values`` must be in ascending order."""
    values = _array_literal(sorted_values)
    strides = F.lit(
        [2**power for power in reversed(range(len(sorted_values).bit_length() + 1))]
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda count, stride: count
        + F.when(F.get(values, count + stride - 1) < key, stride).otherwise(0),
    )
