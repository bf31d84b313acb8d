"""Detect documents that contain an exact or approximate copy of a benchmark test item.

Texts are compared as sequences of lower-case words. An item that allows ``k`` word insertions, deletions or
substitutions is split into ``k + 1`` segments, so any match contains at least one segment unchanged. Corpus n-grams are
looked up in the segment index, and the window around each hit is verified with Myers' bit-parallel edit distance. The
search shuffles no text: the benchmark is broadcast in blocks of bounded size, and the corpus is scanned once per block.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import edits
from tickloom.llm.batches import (
    map_slices,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
    share,
)
from tickloom.llm.documents import (
    DOC_KEY_COLUMNS,
    join_annotations,
    select_keyed_texts,
    sanitized_text,
)
from tickloom.llm.hashing import HashLookup, extend_ngram_hashes
from tickloom.llm.words import Texts, TokenizedTexts
from tickloom.sources.workspace import materialize

# Per-item overhead, added to the text size when sizing blocks.
_ITEM_BYTES = 32


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of ``item_id, edits, start, end`` to every row.

    ``benchmark`` has ``item_id`` and ``text``. An item of ``n`` words has leaked if a document contains a span of
    words within ``floor(error_rate * n)`` edits of it. The first best match is reported as zero-based character offsets.

    Null texts and texts without words never match, on either side. Items are deduplicated, and duplicate rows get the
    same leaks. Other columns pass through. An empty benchmark flags nothing, and empty input returns no rows.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    blocks = (
        items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )
    matches = reduce(
        DataFrame.unionByName,
        (_search_block(docs, block, error_rate) for block in blocks),
    )

    leaks = F.sort_array(
        F.collect_set(F.struct("item_id", "edits", "start", "end"))
    ).alias("leaks")
    flagged = join_annotations(
        docs, materialize(matches.groupBy(*DOC_KEY_COLUMNS).agg(leaks))
    )
    return flagged.withColumns(
        {
            "leaks": F.coalesce("leaks", F.array()),
            "contaminated": F.col("leaks").isNotNull(),
        }
    )


def _search_block(docs: DataFrame, items: DataFrame, error_rate: float) -> DataFrame:
    item_ids, texts = (column.to_pylist() for column in items.toArrow().columns)
    broadcast_index = share(
        docs.sparkSession, (item_ids, BenchmarkSegmentIndex(texts, error_rate))
    )

    def search_batch(batch: pa.RecordBatch) -> list:
        ids, index = broadcast_index.value
        row_indices, item_indices, *match_columns = (
            np.array(list(index.search(batch["text"])), np.int64).reshape(-1, 5).T
        )
        return [
            *(batch[name].take(row_indices) for name in DOC_KEY_COLUMNS),
            [ids[i] for i in item_indices],
            *match_columns,
        ]

    output_schema = (
        "doc long, variant long, item_id long, edits int, start int, end int"
    )
    matches = materialize(
        map_slices(select_keyed_texts(docs), search_batch, output_schema)
    )
    broadcast_index.unpersist()
    return matches


class BenchmarkSegmentIndex:
    """Index of the word hashes and segment hashes of benchmark items, for approximate matching."""

    def __init__(self, items: Texts, error_rate: float):
        words = TokenizedTexts(items)
        self._words = words.hashes()
        self._first = words.first
        self._sizes = words.counts()
        self._budgets = np.minimum(
            np.round(self._sizes * error_rate, 6).astype(np.int64), self._sizes - 1
        )

        n_segments = self._budgets + 1
        item_idx = lengths_to_segment_ids(n_segments)
        segment_idx = concat_ranges(0, n_segments)
        starts, ends = (
            i * self._sizes[item_idx] // n_segments[item_idx]
            for i in (segment_idx, segment_idx + 1)
        )
        self._lengths = set((ends - starts).tolist())
        hashes = np.empty(len(item_idx), np.uint64)
        for length, ngram_hashes in self._grams(self._words):
            length_mask = ends - starts == length
            hashes[length_mask] = ngram_hashes[
                (self._first[item_idx] + starts)[length_mask]
            ]
        order = np.argsort(hashes)
        self._pieces = HashLookup(hashes[order])
        self._piece_items = item_idx[order]
        self._piece_starts = starts[order]

    def search(self, texts: Texts) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(text_idx, item_idx, edits, start, end)`` for the best match of each item found in each text."""
        words, best_matches = TokenizedTexts(texts), {}
        hashes = words.hashes()
        for text_idx, item_idx, low, high in self._windows(hashes, words.first):
            pattern = self._words[
                self._first[item_idx] : self._first[item_idx + 1]
            ].tolist()
            budget = (
                best_matches[text_idx, item_idx][0] - 1
                if (text_idx, item_idx) in best_matches
                else self._budgets[item_idx]
            )
            if budget >= 0 and (
                match := edits.find_best_match(
                    pattern, hashes[low:high].tolist(), budget
                )
            ):
                distance, start, end = match
                span = words.starts[low + start], words.ends[low + end - 1]
                best_matches[text_idx, item_idx] = distance, *(
                    words.characters_before(offset, text_idx) for offset in span
                )
        return ((*pair, *match) for pair, match in best_matches.items())

    def _grams(self, word_hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(length, ngram_hashes)`` for each distinct segment length."""
        ngram_hashes = word_hashes
        for length in range(1, max(self._lengths, default=0) + 1):
            ngram_hashes = (
                ngram_hashes
                if length == 1
                else extend_ngram_hashes(ngram_hashes, word_hashes, length)
            )
            if length in self._lengths:
                yield length, ngram_hashes

    def _windows(
        self, word_hashes: np.ndarray, text_offsets: np.ndarray
    ) -> list[list[int]]:
        """Return candidate windows ``[text_idx, item_idx, low, high]`` of words around the hits, merging overlaps."""
        hits = [
            np.stack(self._pieces.find(ngram_hashes))
            for _, ngram_hashes in self._grams(word_hashes)
        ]
        positions, segment_idx = np.concatenate(
            [np.empty((2, 0), np.int64), *hits], axis=1
        )
        text_idx = np.searchsorted(text_offsets, positions, "right") - 1
        item_idx = self._piece_items[segment_idx]
        aligned_starts = positions - self._piece_starts[segment_idx]
        budgets = self._budgets[item_idx]
        lows = np.maximum(aligned_starts - budgets, text_offsets[text_idx])
        highs = np.minimum(
            aligned_starts + self._sizes[item_idx] + budgets, text_offsets[text_idx + 1]
        )

        text_idx, item_idx, lows, highs = np.stack([text_idx, item_idx, lows, highs])[
            :, np.lexsort((aligned_starts, item_idx, text_idx))
        ]
        bounds = run_bounds(text_idx, item_idx, np.cumsum(lows > np.roll(highs, 1)))
        first_idx, last_idx = bounds[:-1], bounds[1:] - 1
        return np.stack(
            [
                text_idx[first_idx],
                item_idx[first_idx],
                lows[first_idx],
                highs[last_idx],
            ],
            axis=1,
        ).tolist()
