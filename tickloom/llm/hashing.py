"""Vectorised 64-bit hashing of short byte ranges. The hashes are well mixed, but not cryptographic."""

import numpy as np

from tickloom.llm.batches import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values. Different seeds give uncorrelated results."""
    mixed = values + np.uint64(int(GOLDEN_GAMMA) * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_spans(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each non-empty span ``values[start:end]`` by summing its 8-byte blocks, each mixed with its position."""
    if not len(starts):
        return np.empty(0, np.uint64)
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = (ends - starts) * values.itemsize
    block_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    positions = concat_ranges(0, block_counts)

    blocks = block_view[
        np.repeat(starts * values.itemsize, block_counts) + (positions << 3)
    ]
    blocks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[((lengths - 1) & 7) + 1]
    blocks ^= mix64(np.arange(block_counts.max(), dtype=np.uint64), seed)[positions]
    return np.add.reduceat(mix64(blocks, seed), offsets[:-1]) + lengths.astype(
        np.uint64
    )


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray, length: int
) -> np.ndarray:
    """Extend the hashes of all n-grams of ``length - 1`` words to those of all n-grams of ``length`` words."""
    return ngram_hashes[:-1] * GOLDEN_GAMMA + word_hashes[length - 1 :]


class HashLookup:
    """Binary search over hashes sorted in ascending order. A prefilter on the leading bits rejects most misses early."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._hashes = sorted_hashes
        prefix_bits = len(sorted_hashes).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._is_present = np.zeros(2**prefix_bits, bool)
        self._is_present[sorted_hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all index pairs ``(i, j)`` where ``values[i]`` equals the hash at ``j``, as two arrays."""
        candidates = np.flatnonzero(
            self._is_present[(values >> self._shift).view(np.int64)]
        )
        starts, ends = (
            np.searchsorted(self._hashes, values[candidates], side)
            for side in ("left", "right")
        )
        return np.repeat(candidates, ends - starts), concat_ranges(
            starts, ends - starts
        )
