"""Content-defined chunking with a gear rolling hash.

A chunk boundary is placed wherever the hash of the preceding bytes is the local minimum within a fixed radius.
Boundaries therefore depend only on nearby text, and an insertion does not affect distant ones. Unlike testing the
hash's low bits, this gives fairly uniform chunk sizes, so even a short passage is sure to contain complete chunks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import concat_ranges, get_bytes_and_offsets
from tickloom.llm.hashing import hash_spans, mix64

# The 32-bit hash is updated as ``(hash << 2) + gear[byte]``, so its window is 16 bytes.
_GEAR_TABLE = (mix64(np.arange(256, dtype=np.uint64)) >> 32).astype(np.uint32)
_SHIFT, _WINDOW = 2, 16

_NO_BOUNDARY = np.uint32(2**32 - 1)
_MAX_CHUNK_RADII = 16


def chunk_texts(texts: pa.Array, radius: int) -> tuple[np.ndarray, ...]:
    """Return the text index, byte offset, length and two 64-bit hashes of each chunk, in order.

    Chunks are about ``2 * radius`` bytes long. They start at word boundaries where possible, and never inside a UTF-8
    character.
    """
    padding = b"\0" * max(radius, _WINDOW)
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(padding, texts.cast(pa.binary()), padding, b"")
    )
    text_starts = offsets[:-1] + len(padding)
    text_ends = offsets[1:] - len(padding)
    is_continuation = (data & 0xC0) == 0x80

    ranks = np.full(len(data), _NO_BOUNDARY)
    ranks[1:] = (gear_hashes(data) >> 1 | (data > ord(" ")).astype(np.uint32) << 31)[
        :-1
    ]
    np.putmask(ranks, is_continuation, _NO_BOUNDARY)
    ranks[
        np.concatenate([offsets[:-1], text_ends])[:, None] + np.arange(len(padding))
    ] = _NO_BOUNDARY
    window_min = _sliding_minimum(ranks, radius)
    inner_ranks = ranks[radius:-radius]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[radius:-radius] = (inner_ranks < window_min[: len(inner_ranks)]) & (
        inner_ranks <= window_min[radius + 1 :]
    )
    is_boundary[text_starts[text_starts < text_ends]] = True

    def get_text_indices_and_lengths(
        starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        return (
            text_indices,
            np.minimum(np.append(starts, len(data))[1:], text_ends[text_indices])
            - starts,
        )

    # Text with a short period has no unique local minimum, so fall back to fixed-size chunks.
    starts, split_size = np.flatnonzero(is_boundary), _MAX_CHUNK_RADII * radius
    n_splits = np.maximum(get_text_indices_and_lengths(starts)[1] // split_size, 1)
    starts = np.repeat(starts, n_splits) + concat_ranges(0, n_splits) * split_size
    while (is_mid_char := is_continuation[starts]).any():
        starts += is_mid_char

    text_indices, lengths = get_text_indices_and_lengths(starts)
    hashes = (hash_spans(data, starts, starts + lengths, seed) for seed in (1, 2))
    return text_indices, starts - text_starts[text_indices], lengths, *hashes


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each byte. The hash is linear, so window doubling replaces a per-byte loop."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < _WINDOW:
        hashes[window_size:] += hashes[:-window_size] << _SHIFT * window_size
        window_size *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
