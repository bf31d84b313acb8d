"""Exact Jaccard self-join of the sets in one tile, using relations between sets to prune work.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).

* Index-level skipping: each token's posting list is split into blocks by set size, each sorted by token position. Once
  an entry's position is too late to reach the required overlap, the rest of its block is skipped as well.
* Answer-level skipping: a set probes the index with a relaxed threshold. Jaccard distance is a metric, so the results
  include every match of the sets very similar to it. Those sets skip probing and instead adjust its overlap counts for
  the few tokens that differ.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np

from tickloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
)

# Maximum Jaccard distance at which a set's matches are derived from another set's probe.
_MAX_DERIVATION_DISTANCE = Fraction(1, 10)


def ceil_fraction(fraction: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Compute ``ceil(fraction * sizes)`` in integer arithmetic to avoid rounding errors."""
    return -(-sizes * fraction.numerator // fraction.denominator)


class SetIndex:
    """Inverted index over non-empty sets, given as a flat ``elements`` array and per-set ``sizes``."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        self.sizes = sizes
        self._starts = lengths_to_offsets(sizes)
        self._threshold = threshold
        self._deriving_distance = min(_MAX_DERIVATION_DISTANCE, threshold / 2)
        self._lowered = threshold - self._deriving_distance

        # Assign token ids by ascending element frequency, build each token's posting list and sort each set.
        set_ids = lengths_to_segment_ids(sizes)
        element_order = np.argsort(elements)
        bounds = run_bounds(elements[element_order])
        frequency_order = np.argsort(np.diff(bounds), kind="stable")
        self._frequencies = np.diff(bounds)[frequency_order]
        self._holders = set_ids[
            element_order[concat_ranges(bounds[frequency_order], self._frequencies)]
        ]
        self._holder_starts = lengths_to_offsets(self._frequencies)
        self._tokens = (
            np.sort(self._holders << 32 | lengths_to_segment_ids(self._frequencies))
            & 0xFFFFFFFF
        )

        prefix_lengths = self._prefix_lengths(sizes)
        set_ids = lengths_to_segment_ids(prefix_lengths)
        positions = concat_ranges(0, prefix_lengths)
        block_keys = (
            self._tokens[self._starts[set_ids] + positions] << 32 | sizes[set_ids]
        )
        order = np.lexsort((positions, block_keys))
        self._block_starts = run_bounds(block_keys[order])
        self._blocks = block_keys[order[self._block_starts[:-1]]]
        self._entry_sets, self._entries = (
            set_ids[order],
            lengths_to_segment_ids(np.diff(self._block_starts)) << 32
            | positions[order],
        )

    def most_central_first(self) -> np.ndarray:
        """Return set ids by descending mean token frequency, so sets with widely reusable probes come first."""
        return np.argsort(
            -np.add.reduceat(self._frequencies[self._tokens], self._starts[:-1])
            / self.sizes
        )

    def answers(
        self,
        order: Iterable[int],
        should_process: Callable[[int], bool] = lambda _: True,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set's id, the ids of the sets that meet the threshold (including itself) and their overlaps.

        ``should_process`` is evaluated lazily as each set is reached, and sets that fail it are skipped.
        """
        is_pending = np.ones(len(self.sizes), bool)
        for pivot_id in order:
            if not is_pending[pivot_id] or not should_process(pivot_id):
                continue
            candidates, overlaps = self._reaching(
                self._lowered, pivot_id, *self._probe(pivot_id)
            )
            neighbour_ids, _ = self._reaching(
                1 - self._deriving_distance, pivot_id, candidates, overlaps
            )
            for set_id in [pivot_id, *neighbour_ids.tolist()]:
                if is_pending[set_id] and should_process(set_id):
                    is_pending[set_id] = False
                    set_overlaps = (
                        overlaps
                        if set_id == pivot_id
                        else overlaps
                        + self._overlap_changes(pivot_id, set_id)[candidates]
                    )
                    yield set_id, *self._reaching(
                        self._threshold, set_id, candidates, set_overlaps
                    )

    def _prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - ceil_fraction(self._lowered, sizes) + 1

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._starts[set_id] : self._starts[set_id + 1]]

    def _probe(self, set_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sets passing the prefix, length and position filters at the relaxed threshold, with their overlaps."""
        size = self.sizes[set_id]
        query_tokens = self._set(set_id)
        overlap_ratio = self._lowered / (1 + self._lowered)
        prefix = query_tokens[: self._prefix_lengths(size)] << 32
        max_sizes = (
            size - np.arange(len(prefix))
        ) * overlap_ratio.denominator // overlap_ratio.numerator - size
        first_blocks = np.searchsorted(
            self._blocks, prefix + ceil_fraction(self._lowered, size)
        )
        block_ids = concat_ranges(
            first_blocks,
            np.searchsorted(self._blocks, prefix + max_sizes, "right") - first_blocks,
        )

        candidate_sizes = self._blocks[block_ids] & 0xFFFFFFFF
        starts = self._block_starts[block_ids]
        max_positions = candidate_sizes - ceil_fraction(
            overlap_ratio, size + candidate_sizes
        )
        ends = np.searchsorted(
            self._entries, (block_ids << 32) + max_positions, "right"
        )
        candidates = np.flatnonzero(
            np.bincount(self._entry_sets[concat_ranges(starts, ends - starts)])
        )

        in_query = np.zeros(len(self._frequencies), bool)
        in_query[query_tokens] = True
        is_shared = in_query[
            self._tokens[
                concat_ranges(self._starts[candidates], self.sizes[candidates])
            ]
        ]
        return candidates, np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )

    def _overlap_changes(self, pivot_id: int, neighbour_id: int) -> np.ndarray:
        """Return each set's overlap with ``neighbour_id`` minus its overlap with ``pivot_id``."""

        def count_difference_overlaps(left_id: int, right_id: int) -> np.ndarray:
            tokens = np.setdiff1d(
                self._set(left_id), self._set(right_id), assume_unique=True
            )
            postings = self._holders[
                concat_ranges(self._holder_starts[tokens], self._frequencies[tokens])
            ]
            return np.bincount(postings, minlength=len(self.sizes))

        return count_difference_overlaps(
            neighbour_id, pivot_id
        ) - count_difference_overlaps(pivot_id, neighbour_id)

    def _reaching(
        self,
        min_similarity: Fraction,
        set_id: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = overlaps >= ceil_fraction(
            min_similarity, self.sizes[set_id] + self.sizes[candidates] - overlaps
        )
        return candidates[is_match], overlaps[is_match]
