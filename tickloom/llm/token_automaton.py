"""Compile BPE merges into a deterministic finite automaton (DFA) that accepts exactly the canonical tokenisations.

The DFA starts as one state with a self-loop for every byte. Each merge ``left + right`` then adds a transition for the
merged token alongside every transition for ``left``, and a new state after ``left`` with no transition for ``right``.
See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).

Transitions with the same label share a target state, and a merged token inherits the missing transitions of its left
half. Labels can therefore be numbered so that each merge removes one contiguous range, and a state's row of the
transition table is a short list of range bounds instead of one cell per token.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

_NONE = -1


class TokenAutomaton:
    """BPE tokenisation DFA built from a ``vocabulary`` (token bytes to id) and ``merges`` in priority order."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        token_ids = {bytes([byte]): vocabulary[bytes([byte])] for byte in range(256)}
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} must make a new token from two earlier ones"
                )
            token_ids[left + right] = vocabulary[left + right]
        vocab_size = max(token_ids.values()) + 1
        self._add_gadgets(
            [(token_ids[a], token_ids[b], token_ids[a + b]) for a, b in merges],
            vocab_size,
        )
        self._index_spellings(
            {
                text: token
                for text, token in token_ids.items()
                if self._after[token] is not None
            },
            vocab_size,
        )

    def _add_gadgets(
        self, rules: Sequence[tuple[int, int, int]], vocab_size: int
    ) -> None:
        # Tokens form a forest in which each merged token is a child of its left half.
        subtree_size = [1] * vocab_size
        for left, _, merged in reversed(rules):
            subtree_size[left] += subtree_size[merged]

        # Label each subtree contiguously in post-order: children in merge order, then the root.
        next_label, self._label, n_labels = [0] * vocab_size, [0] * vocab_size, 0
        for token in sorted(
            set(range(vocab_size)) - {merged for _, _, merged in rules}
        ):
            next_label[token], n_labels = n_labels, n_labels + subtree_size[token]
            self._label[token] = n_labels - 1

        self._start = array("H" if vocab_size < 2**16 else "I")
        self._after = [self._start] * vocab_size
        for left, right, merged in rules:
            left_state = self._after[left]
            right_state = self._after[right]
            if (
                left_state is None
                or right_state is None
                or bisect_right(left_state, self._label[right]) & 1
            ):
                # Earlier merges never leave this pair adjacent, so the merged token gets no transitions.
                self._after[merged] = None
            else:
                self._after[merged] = right_state
                self._after[left] = _exclude_label_range(
                    left_state, next_label[right], self._label[right] + 1
                )
            next_label[merged] = next_label[left]
            next_label[left] += subtree_size[merged]
            self._label[merged] = next_label[left] - 1

    def _index_spellings(self, token_ids: Mapping[bytes, int], vocab_size: int) -> None:
        """Build a byte trie for looking up the tokens that match at a given position in a word."""
        self._child, self._longest = {}, [_NONE]
        self._length, self._shorter = [0] * vocab_size, [_NONE] * vocab_size
        for token_bytes in sorted(token_ids):
            node, token = 0, token_ids[token_bytes]
            for byte in token_bytes:
                parent = node
                node = self._child.setdefault(node << 8 | byte, len(self._longest))
                if node == len(self._longest):
                    self._longest.append(self._longest[parent])
            self._length[token], self._shorter[token], self._longest[node] = (
                len(token_bytes),
                self._longest[node],
                token,
            )

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique DFA path for ``word``.

        Tries the longest match first and backtracks on failure. Each prefix has only one path, so a failed position is
        never revisited and the running time is linear in the word length.
        """
        get_child = self._child.get
        longest = self._longest
        shorter = self._shorter
        length = self._length
        label, next_state = self._label, self._after
        path = []
        state = self._start
        pos = 0
        end = len(word)
        while pos < end:
            node, lookahead = 0, pos
            while lookahead < end and (child := get_child(node << 8 | word[lookahead])):
                node, lookahead = child, lookahead + 1
            token = longest[node]
            while bisect_right(state, label[token]) & 1:
                while shorter[token] == _NONE:
                    token = path.pop()
                    pos -= length[token]
                    state = next_state[path[-1]] if path else self._start
                token = shorter[token]
            path.append(token)
            pos += length[token]
            state = next_state[token]
        return path


def _exclude_label_range(state: array, start: int, stop: int) -> array:
    """Return a copy of ``state`` that also excludes the labels in ``[start, stop)``."""
    start_index = bisect_left(state, start)
    stop_index = bisect_right(state, stop)
    bounds = [
        bound
        for bound, index in ((start, start_index), (stop, stop_index))
        if index % 2 == 0
    ]
    return state[:start_index] + array(state.typecode, bounds) + state[stop_index:]
