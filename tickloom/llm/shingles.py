"""Compute word shingle sets for a batch of texts, as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)
from tickloom.llm.hashing import extend_ngram_hashes, hash_spans


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the number of shingles per text.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """
    word_hashes, counts = _hash_words(texts)
    # Zero-pad each text so that short texts still fill one shingle.
    starts = lengths_to_offsets(counts + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes
    ngram_hashes = padded
    for n in range(2, shingle_words + 1):
        ngram_hashes = extend_ngram_hashes(ngram_hashes, padded, n)

    counts = np.maximum(counts - shingle_words + 1, counts > 0)
    shingles = ngram_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = get_bytes_and_offsets(texts)
    in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    is_upper = (content >= ord("A")) & (content <= ord("Z"))
    return hash_spans(content + is_upper * np.uint8(0x20), starts, ends), np.diff(
        np.searchsorted(starts, offsets)
    )
