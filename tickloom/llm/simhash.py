"""Compute SimHash signatures for a batch of word sets."""

import numpy as np

from tickloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
)
from tickloom.llm.hashing import mix64

# Eight one-byte counters are packed into each uint64, so they must be widened to count past 255.
_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_COUNT = 255


def simhash(word_hashes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Return a signature of ``size`` bytes, a multiple of 8, for each segment of ``word_hashes``.

    ``counts`` gives the segment lengths, which must be positive. Each bit is a majority vote over the segment's
    distinct words. Deduplicating stops a language's most frequent words from dominating the signatures of long texts.
    """
    if not len(counts):
        return np.empty((0, size), np.uint8)
    keys = np.sort(
        lengths_to_segment_ids(counts).view(np.uint64) << 32 | word_hashes >> 32
    )
    keys = keys[run_bounds(keys)[:-1]]
    bounds = run_bounds(keys >> 32)
    features = keys & 0xFFFFFFFF
    n_features = np.diff(bounds)
    n_chunks = -(-n_features // _BYTE_COUNT)
    chunk_starts = (
        np.repeat(bounds[:-1], n_chunks) + concat_ranges(0, n_chunks) * _BYTE_COUNT
    )

    packed = np.empty((len(chunk_starts), size // 8, 8), np.uint64)
    for lane in range(size // 8):
        lane_hashes = mix64(features, lane)
        for bit in range(8):
            packed[:, lane, bit] = np.add.reduceat(
                lane_hashes >> bit & _LOW_BITS, chunk_starts
            )
    bit_counts = packed.view(np.uint8).reshape(len(chunk_starts), -1).astype(np.int32)
    chunk_offsets = lengths_to_offsets(n_chunks)
    totals = bit_counts[chunk_offsets[:-1]]
    for segment in np.flatnonzero(n_chunks > 1):
        totals[segment] = bit_counts[
            chunk_offsets[segment] : chunk_offsets[segment + 1]
        ].sum(axis=0)
    return np.packbits(totals > (n_features // 2).astype(np.int32)[:, None], axis=1)
