"""Hamming-distance similarity self-join of bit signatures, using pigeonhole blocking.

Each signature is replicated once per block and sharded by that block's value. Within a shard, signatures are compared
only if they also match on one of the next few bytes. This gives the recall of many join keys at the shuffle cost of a
few. Signatures are packed many to a row for the shuffle.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    runs_to_binary,
    map_groups,
    map_slices,
    get_bytes_and_offsets,
    run_bounds,
)
from tickloom.llm.expressions import hash_partition_id
from tickloom.llm.hashing import mix64
from tickloom.operators.graph import label_local_components

# Sampling interval (1 in N rows) for detecting skewed buckets, and the maximum number of them to broadcast.
_CROWD_SAMPLING = 64
_MAX_CROWDED_BUCKETS = 100_000
# Even without duplicates, the largest buckets are tens of times the mean size.
_USUAL_SKEW = 64
# Runs of equal keys up to this length get a vectorised all-pairs comparison. Longer runs use breadth-first search.
_SHORT_RUN = 32
_COMPARISONS_AT_ONCE = 2**16


class _Band(NamedTuple):
    """Signatures are shuffled by their ``key`` bytes, and compared if they also match on one of the ``extra`` bytes."""

    key: list[int]
    extra: list[int]


@dataclass(frozen=True)
class HammingJoin:
    """Groups signatures that are close in Hamming distance.

    Two signatures are close if they match on one of their ``blocks`` and on one of the ``extra_bytes`` after it, and at
    most ``max_bit_share`` of their bits differ. By the pigeonhole principle, all pairs that differ in fewer bits than
    there are blocks are close, as are most other pairs within the threshold. Wider blocks reduce random collisions on
    a very large corpus, but more are needed for the same recall. Each task compares about ``shard_rows`` signatures.
    """

    blocks: int = 12
    block_bytes: int = 2
    extra_bytes: int = 6
    max_bit_share: float = 0.2
    shard_rows: int = 200_000

    def __post_init__(self):
        if (
            self.size % 8
            or not 1 <= self.block_bytes <= 3
            or not self.block_bytes <= self.extra_bytes < self.size
        ):
            raise ValueError(
                "Blocks of 1 to 3 bytes must fill whole 64-bit words, with at least as many extra bytes"
            )

    @cached_property
    def size(self) -> int:
        """The signature size in bytes."""
        return self.blocks * self.block_bytes

    @cached_property
    def max_bits(self) -> int:
        """The maximum Hamming distance between close signatures."""
        return int(8 * self.size * self.max_bit_share)

    def is_close(self, diff_bits: int) -> bool:
        """Return whether two signatures are close, given the XOR of their little-endian values."""
        if diff_bits.bit_count() > self.max_bits:
            return False
        cyclic_diff = diff_bits.to_bytes(self.size, "little") * 2
        width = self.block_bytes
        matching_block_ends = (
            end
            for end in range(width, self.size + 1, width)
            if cyclic_diff.count(0, end - width, end) == width
        )
        return any(
            0 in cyclic_diff[end : end + self.extra_bytes]
            for end in matching_block_ends
        )

    def groups(self, rows: DataFrame) -> DataFrame:
        """Return ``group, signature`` rows such that any two close signatures share a group.

        ``rows`` has a unique ``node`` and its ``signature``. A bucket larger than a shard is salted across tasks and
        emitted as one group without comparing its signatures.
        """
        n_rows = rows.count()
        bands = self._routes(n_rows)
        n_shards = math.ceil(n_rows / self.shard_rows)
        skewed_buckets = self._crowded_buckets(rows, bands)

        def assign_shards(batch: pa.RecordBatch) -> list:
            signatures = self._matrix(batch["signature"])
            band_outputs = []
            salt = mix64(signatures.view(np.uint64)).sum(dtype=np.uint64)
            for band_idx, band in enumerate(bands):
                buckets = mix64(_pack_signature_bytes(signatures, band.key), band_idx)
                is_skewed = np.isin(buckets, skewed_buckets)
                shards = np.where(
                    is_skewed,
                    buckets + salt,
                    mix64(buckets % np.uint64(n_shards), band_idx),
                )
                order = np.argsort(shards)
                bounds = run_bounds(shards[order])
                first_rows = order[bounds[:-1]]
                group_ids = pa.array(
                    buckets[first_rows].view(np.int64), mask=~is_skewed[first_rows]
                )
                columns = [
                    shards[first_rows].view(np.int64),
                    np.full(len(first_rows), band_idx),
                    group_ids,
                ]
                band_outputs.append(
                    [*map(pa.array, columns), runs_to_binary(signatures[order], bounds)]
                )
            return [pa.concat_arrays(column) for column in zip(*band_outputs)]

        def cluster_shards(batch: pa.RecordBatch) -> list:
            group_ids, members = [], []
            for start, end in pairwise(run_bounds(batch["shard"].to_numpy())):
                signatures = self._matrix(batch["signatures"][start:end])
                group_id = batch["group"][start].as_py()
                if group_id is None:
                    matched_rows, group_id = self._chains(
                        signatures, bands[batch["route"][start].as_py()]
                    )
                    signatures = signatures[matched_rows]
                group_ids.append(np.broadcast_to(group_id, len(signatures)))
                members.append(runs_to_binary(signatures))
            return [np.concatenate(group_ids), pa.concat_arrays(members)]

        shard_schema = "shard long, route int, group long, signatures binary"
        sharded = map_slices(
            rows.select("signature"), assign_shards, shard_schema, "signature"
        )
        return map_groups(
            sharded, "shard", cluster_shards, "group long, signature binary"
        ).distinct()

    def _routes(self, n_rows: int) -> list[_Band]:
        """Return one band per block, or one per block and extra byte if normal bucket sizes would exceed a shard."""
        bands = []
        for start in range(0, self.size, self.block_bytes):
            positions = [
                (start + offset) % self.size
                for offset in range(self.block_bytes + self.extra_bytes)
            ]
            bands.append(
                _Band(positions[: self.block_bytes], positions[self.block_bytes :])
            )
        if n_rows * _USUAL_SKEW <= self.shard_rows * 256**self.block_bytes:
            return bands
        return [_Band([*key, pos], [pos]) for key, extra in bands for pos in extra]

    def _crowded_buckets(self, rows: DataFrame, bands: list[_Band]) -> np.ndarray:
        def count_by_bucket(batch: pa.RecordBatch) -> tuple:
            signatures = self._matrix(batch["signature"])
            buckets = [
                mix64(_pack_signature_bytes(signatures, band.key), band_idx)
                for band_idx, band in enumerate(bands)
            ]
            return np.unique(np.concatenate(buckets).view(np.int64), return_counts=True)

        sample_interval = min(_CROWD_SAMPLING, self.shard_rows)
        sample = rows.where(hash_partition_id("node", sample_interval) == 0).select(
            "signature"
        )
        bucket_sizes = (
            map_slices(sample, count_by_bucket, "bucket long, size long", "signature")
            .groupBy("bucket")
            .sum("size")
        )
        skewed_buckets = bucket_sizes.toDF("bucket", "size").where(
            F.col("size") * sample_interval > self.shard_rows
        )
        largest_buckets = skewed_buckets.orderBy(F.desc("size"), "bucket").limit(
            _MAX_CROWDED_BUCKETS
        )
        return largest_buckets.toArrow()["bucket"].to_numpy().view(np.uint64)

    def _matrix(self, packed: pa.Array) -> np.ndarray:
        return get_bytes_and_offsets(packed)[0].reshape(-1, self.size)

    def _chains(
        self, signatures: np.ndarray, band: _Band
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows that are close to another row, and their connected component ids.

        Ids are derived from the signatures, so the same component gets the same id in every band.
        """
        words = signatures.view(np.uint64)
        pairs = [np.empty((2, 0), np.int64)]
        indexed_keys = _pack_signature_bytes(
            signatures, band.key[: self.block_bytes]
        ) << 40 | np.arange(len(words), dtype=np.uint64)
        for pos in band.extra:
            sorted_keys = np.sort(
                indexed_keys | signatures[:, pos].astype(np.uint64) << 32
            )
            pairs += self._close_pairs(
                words, (sorted_keys & 0xFFFFFFFF).view(np.int64), sorted_keys >> 32
            )

        components = label_local_components(len(words), *np.concatenate(pairs, axis=1))
        rows = np.flatnonzero(np.bincount(components)[components] > 1)
        component_ids = np.zeros(len(words), np.uint64)
        np.maximum.at(component_ids, components[rows], mix64(words[rows].sum(axis=1)))
        return rows, component_ids[components[rows]].view(np.int64)

    def _close_pairs(
        self, words: np.ndarray, rows: np.ndarray, keys: np.ndarray
    ) -> list[np.ndarray]:
        """Return enough pairs to connect the close ``rows`` within each run of equal ``keys``."""
        pairs = []
        has_next = np.append(keys[1:] == keys[:-1], False)
        for key in np.unique(
            keys[_SHORT_RUN:][keys[_SHORT_RUN:] == keys[:-_SHORT_RUN]]
        ):
            run = slice(np.searchsorted(keys, key), np.searchsorted(keys, key, "right"))
            pairs += self._spanning_pairs(words, rows[run])
            has_next[run] = False

        positions, offset = np.flatnonzero(has_next), 1
        while len(positions):
            candidates = np.stack([rows[positions], rows[positions + offset]])
            pairs.append(
                candidates[
                    :,
                    self._are_near(
                        words.take(candidates[0], axis=0),
                        words.take(candidates[1], axis=0),
                    ),
                ]
            )
            positions = positions[has_next[positions + offset]]
            offset = offset + 1
        return pairs

    def _spanning_pairs(
        self, words: np.ndarray, unvisited: np.ndarray
    ) -> list[np.ndarray]:
        """Return the edges of a spanning forest, found by breadth-first search.

        Each row is compared only with unvisited rows, so a few rows are enough to cover a cluster of near-duplicates.
        """
        pairs, frontier = [], unvisited[:0]
        while len(unvisited):
            if not len(frontier):
                frontier, unvisited = unvisited[:1], unvisited[1:]
            rows, frontier = np.split(
                frontier, [_COMPARISONS_AT_ONCE // (len(unvisited) + 1) + 1]
            )
            is_near = self._are_near(words[unvisited, None], words[rows])
            is_reached = is_near.any(axis=1)
            pairs.append(
                np.stack(
                    [rows[is_near[is_reached].argmax(axis=1)], unvisited[is_reached]]
                )
            )
            frontier = np.append(frontier, unvisited[is_reached])
            unvisited = unvisited[~is_reached]
        return pairs

    def _are_near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            sum(np.moveaxis(np.bitwise_count(left ^ right).astype(np.int16), -1, 0))
            <= self.max_bits
        )


def _pack_signature_bytes(signatures: np.ndarray, positions: list[int]) -> np.ndarray:
    """Pack the bytes at ``positions`` of each signature into one little-endian integer."""
    return sum(
        signatures[:, pos].astype(np.uint64) << 8 * i for i, pos in enumerate(positions)
    )
