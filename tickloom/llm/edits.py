"""Levenshtein distance using Myers' bit-parallel algorithm, with arbitrary-precision integers as bit vectors.

See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming" (1999).
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import repeat
from os.path import commonprefix

_ANCHOR, _STRETCH = 6, 128


def distance(first: Sequence, second: Sequence) -> int:
    """Return the minimum number of insertions, deletions and substitutions that turn one sequence into the other."""
    ((vp, vn),) = deque(_iter_dp_columns(first, second, start_cost=1), maxlen=1)
    return len(second) + vp.bit_count() - vn.bit_count()


def find_best_match(
    pattern: Sequence, text: Sequence, budget: int
) -> tuple[int, int, int] | None:
    """Return ``(edits, start, end)`` for the first best match of a non-empty ``pattern`` in ``text``.

    Returns ``None`` if there is no match within ``budget`` edits.
    """
    distances = _last_dp_row(pattern, text, start_cost=0)
    if (min_distance := min(distances)) > budget:
        return None
    end = distances.index(min_distance)
    window = text[max(end - len(pattern) - min_distance, 0) : end]
    reverse_distances = _last_dp_row(pattern[::-1], window[::-1], start_cost=1)
    return min_distance, end - reverse_distances.index(min_distance), end


def is_within(first: str, second: str, budget: int) -> bool:
    """Return whether ``distance(first, second) <= budget``.

    The common prefix and suffix are stripped first, which does not affect the distance.
    """
    if abs(len(first) - len(second)) > budget:
        return False
    for _ in range(2):
        prefix_length = len(commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return distance(first, second) <= budget


def is_plainly_within(one: str, other: str, budget: int) -> bool:
    """Return whether a greedy alignment, resynchronised on a nearby anchor after each mismatch, is within ``budget``.

    This is a much faster sufficient condition for ``is_within``. Edits are counted in bytes, which is an upper bound
    on the number of characters edited.
    """
    first = one.encode()
    second = other.encode()
    i = 0
    j = 0
    while max(len(first) - i, len(second) - j) > budget:
        length = min(len(first) - i, len(second) - j, _STRETCH)
        diff_bits = int.from_bytes(first[i : i + length]) ^ int.from_bytes(
            second[j : j + length]
        )
        prefix_length = length - (diff_bits.bit_length() + 7) // 8
        i, j = i + prefix_length, j + prefix_length
        if prefix_length == _STRETCH:
            continue

        skip = 0
        while (
            anchor_pos := second.find(
                first[i + skip : i + skip + _ANCHOR], j, j + 2 * skip + 16
            )
        ) < 0:
            skip += 1 + skip // 2
        gap_cost = max(skip, anchor_pos - j)
        if not 0 < gap_cost <= budget or i + skip >= len(first):
            return max(len(first) - i, len(second) - j) <= budget
        i = i + skip
        j = anchor_pos
        budget = budget - gap_cost
    return True


def _last_dp_row(pattern: Sequence, text: Sequence, start_cost: int) -> list[int]:
    """Return the edit distance of the best match of ``pattern`` ending at each position in ``text``.

    Each leading symbol of ``text`` that is skipped costs ``start_cost``.
    """
    columns = enumerate(_iter_dp_columns(pattern, text, start_cost))
    return [
        pos * start_cost + vp.bit_count() - vn.bit_count() for pos, (vp, vn) in columns
    ]


def _iter_dp_columns(
    pattern: Sequence, text: Sequence, start_cost: int
) -> Iterator[tuple[int, int]]:
    """Yield each column of the DP matrix as bit vectors ``(vp, vn)`` of its positive and negative vertical deltas.

    In the same notation, ``d0`` marks zero diagonal deltas and ``hp`` positive horizontal deltas.
    """
    match_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << pos
    vp = all_ones = (1 << len(pattern)) - 1
    yield vp, (vn := 0)
    for eq in map(match_masks.get, text, repeat(0)):
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp = (vn | (all_ones ^ (d0 | vp))) << 1 | start_cost
        vp = ((vp & d0) << 1 | (all_ones ^ (d0 | hp))) & all_ones
        vn = hp & d0 & all_ones
        yield vp, vn
