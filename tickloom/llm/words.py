"""Vectorized word tokenization that ignores case, whitespace and punctuation."""

import unicodedata
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    get_bytes_and_offsets,
)
from tickloom.llm.hashing import hash_spans

# Kana and Han are written without spaces, so each character counts as a word. All are three bytes in UTF-8.
_UNSPACED_SCRIPT_RANGE = range(0x3040, 0xA000)

Texts = pa.Array | Sequence[str]


class TokenizedTexts:
    """A batch of non-null texts tokenized into words. A word is a lowercased run of letters, marks and digits.

    ``content`` holds the UTF-8 bytes of all texts, each followed by a newline. ``starts`` and ``ends`` are the byte
    offsets of the words, and ``text_starts`` those of the texts. Text ``i`` contains words ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: Texts):
        lowercased = pc.utf8_lower(pa.array(texts, pa.string()))
        content, self.text_starts = get_bytes_and_offsets(
            pc.binary_join_element_wise(lowercased, "", "\n")
        )
        is_multibyte = content > 0x7F
        self.content = content
        self._wide_starts = np.flatnonzero(content >= 0xC0)
        self._wide = np.frombuffer(
            content[is_multibyte].tobytes().decode().encode("utf-32-le"), np.uint32
        )

        is_word_byte = (
            is_multibyte
            | (content - np.uint8(ord("a")) < 26)
            | (content - np.uint8(ord("0")) < 10)
        )
        delimiter_starts = self._wide_starts[~_is_word_char(self._wide)]
        is_word_byte[
            concat_ranges(
                delimiter_starts,
                2
                + (content[delimiter_starts] >= 0xE0)
                + (content[delimiter_starts] >= 0xF0),
            )
        ] = False
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        cjk_starts = self._wide_starts[
            (self._wide >= _UNSPACED_SCRIPT_RANGE.start)
            & (self._wide < _UNSPACED_SCRIPT_RANGE.stop)
        ]
        continues_word[cjk_starts] = continues_word[cjk_starts + 3] = False

        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.content, self.starts, self.ends)

    def vocabulary(self) -> tuple[list[str], np.ndarray]:
        """Return the distinct words and the vocabulary index of each word occurrence."""
        word_ids = pa.array(self.hashes()).dictionary_encode().indices.to_numpy()
        representative_indices = np.empty(word_ids.max(initial=-1) + 1, np.int64)
        representative_indices[word_ids] = np.arange(len(word_ids))
        return (
            self._spaced(representative_indices)[0].decode().split(" ")[:-1],
            word_ids,
        )

    def normalised(self) -> list[str]:
        """Return each text as its words joined by single spaces."""
        buffer, offsets = self._spaced(slice(None))
        return [
            buffer[start:end][:-1].decode()
            for start, end in pairwise(offsets[self.first].tolist())
        ]

    def places_of(self, characters: str) -> np.ndarray:
        """Return the sorted byte offsets in ``content`` where any of ``characters`` occurs."""
        ascii_offsets = [
            np.flatnonzero(self.content == ord(char))
            for char in characters
            if char.isascii()
        ]
        multibyte_offsets = self._wide_starts[
            np.isin(self._wide, list(map(ord, characters)))
        ]
        return np.sort(np.concatenate([*ascii_offsets, multibyte_offsets]))

    def characters_before(self, byte_offset: int, text_index: int) -> int:
        """Convert a byte offset in ``content`` to a character offset within the given text."""
        return np.count_nonzero(
            self.content[self.text_starts[text_index] : byte_offset] & 0xC0 != 0x80
        )

    def _spaced(self, indices: np.ndarray | slice) -> tuple[bytes, np.ndarray]:
        """Return the bytes of the selected words, each followed by a space, and their offsets."""
        lengths = self.ends[indices] - self.starts[indices] + 1
        buffer = self.content[concat_ranges(self.starts[indices], lengths)]
        offsets = lengths_to_offsets(lengths)
        buffer[offsets[1:] - 1] = ord(" ")
        return buffer.tobytes(), offsets


def _is_word_char(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(code_points.max(initial=0) + 1, bool)
    lookup[code_points] = True
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [
        unicodedata.category(chr(code))[0] in "LMN" for code in distinct_codes.tolist()
    ]
    return lookup[code_points]
