"""Fuzzy-match words against a lexicon and weight each match by its context."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tickloom.llm.words import Texts, TokenizedTexts

STEM_WILDCARD = "*"

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself yourselves ur dich dir dein deine bist seid toi vous votre tú eres usted ustedes".split()
)
# Words that introduce reported speech or the mention of a word, in the same languages.
REPORTED_SPEECH_WORDS = frozenset(
    """said says called calling wrote quote quoted word words term slur insult
    sagte nannte schrieb zitat wort dit appelé traité écrit mot terme dijo llamó escribió palabra término""".split()
)
QUOTATION_MARKS = '"“”„«»'

_MAX_STATES = 100_000


class Match(NamedTuple):
    """A word's edit distance to the matched term, and the index of that term."""

    edits: int
    term: int


def max_edit_distance(term: str) -> int:
    """Return the edits allowed for a term. Short terms must match exactly, as one edit often gives another word."""
    length = len(term.removesuffix(STEM_WILDCARD))
    return 0 if length < 5 else 1 if length < 9 else 2


class Lexicon:
    """A trie of lower-case ``terms``. A term ending in ``STEM_WILDCARD`` matches any suffix.

    A word is matched by intersecting its Levenshtein automaton with the trie. A state of the intersection maps each
    trie node reachable from the current prefix to its minimum edit distance. States and transitions are built lazily
    and cached, so most words are rejected after a few lookups.
    """

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        self._children = [{}]
        self._budgets = [0]
        self._endings = {}
        self._stems = set()
        for term_id, term in enumerate(self.terms):
            path = [0]
            for char in term.removesuffix(STEM_WILDCARD):
                path.append(
                    self._children[path[-1]].setdefault(char, len(self._children))
                )
                if path[-1] == len(self._children):
                    self._children.append({})
                    self._budgets.append(0)
            for node in path:
                self._budgets[node] = max(self._budgets[node], max_edit_distance(term))
            self._endings.setdefault(path[-1], []).append(term_id)
            if term.endswith(STEM_WILDCARD):
                self._stems.add(path[-1])
        self._states, self._start = {}, None

    def __reduce__(self) -> tuple:
        return Lexicon, (self.terms,)

    def match(self, word: str) -> Match | None:
        """Return the closest term within its ``max_edit_distance`` of the word, if any. Earlier terms win ties."""
        if self._start is None or len(self._states) > _MAX_STATES:
            self._states = {}
            self._start = self._state([(0, 0)])
        state = self._start
        for char in word:
            try:
                state = state[0][char]
            except KeyError:
                state = state[0].setdefault(char, self._step(state[1], char))
            if state is None:
                return None
        return state[2]

    def _step(self, reachable: frozenset, char: str) -> tuple | None:
        """Consume ``char`` as an insertion (free after a stem), or as a match or substitution along a trie edge."""
        candidates = [
            (node, edits + (node not in self._stems)) for node, edits in reachable
        ]
        for node, edits in reachable:
            candidates += [
                (child, edits + (expected != char))
                for expected, child in self._children[node].items()
            ]
        return self._state(candidates)

    def _state(self, candidates: list[tuple[int, int]]) -> tuple | None:
        """Expand ``candidates`` with deletions and return the cached ``(transitions, reachable, match)``, if any."""
        min_edits = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                candidates += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        if (
            reachable := frozenset(min_edits.items())
        ) and reachable not in self._states:
            matches = (
                Match(edits, term_id)
                for node, edits in reachable
                for term_id in self._endings.get(node, ())
            )
            best_match = min(
                (
                    match
                    for match in matches
                    if match.edits <= max_edit_distance(self.terms[match.term])
                ),
                default=None,
            )
            self._states[reachable] = {}, reachable, best_match
        return self._states.get(reachable)


class Hits(NamedTuple):
    """Lexicon hits in a batch of texts. Each hit has a text index, an index into ``matches`` and a context score."""

    matches: list[tuple[str, Match]]
    texts: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    text_lengths: np.ndarray


@dataclass(frozen=True)
class ContextWeights:
    """Score multipliers for a hit, relative to one without context cues.

    ``addressed`` applies if one of ``SECOND_PERSON_WORDS`` is within ``window`` words, ``reported`` if one of
    ``REPORTED_SPEECH_WORDS`` is in the preceding ``window`` words, and ``quoted`` if the hit is between a pair of
    quotation marks. The weights are multiplied, and context never crosses a line boundary.
    """

    window: int = 5
    addressed: float = 1.5
    reported: float = 0.3
    quoted: float = 0.1

    def find(self, lexicon: Lexicon, texts: Texts) -> Hits:
        """Find and score all lexicon hits in the texts. Each distinct word is looked up only once."""
        tokens = TokenizedTexts(texts)
        vocabulary, token_ids = tokens.vocabulary()
        matches_by_id = {
            token_id: match
            for token_id, match in enumerate(map(lexicon.match, vocabulary))
            if match
        }
        match_indices = np.full(len(vocabulary), -1)
        match_indices[list(matches_by_id)] = np.arange(len(matches_by_id))
        hits = np.flatnonzero(match_indices[token_ids] >= 0)

        line_breaks = np.append(-1, tokens.places_of("\n"))
        line_indices = np.searchsorted(line_breaks, tokens.starts[hits])
        line_start = line_breaks[line_indices - 1]
        line_end = line_breaks[line_indices]
        window_start = np.maximum(
            hits - self.window, np.searchsorted(tokens.starts, line_start)
        )
        window_end = np.minimum(
            hits + self.window + 1, np.searchsorted(tokens.starts, line_end)
        )

        def has_cue(cues: frozenset, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            cue_positions = np.flatnonzero(
                np.fromiter(map(cues.__contains__, vocabulary), bool)[token_ids]
            )
            return np.searchsorted(cue_positions, stop) > np.searchsorted(
                cue_positions, start
            )

        quote_offsets = tokens.places_of(QUOTATION_MARKS)
        quotes_before_line, quotes_before_hit, quotes_before_end = (
            np.searchsorted(quote_offsets, offsets)
            for offsets in (line_start, tokens.starts[hits], line_end)
        )
        scores = (
            np.where(
                has_cue(SECOND_PERSON_WORDS, window_start, window_end),
                self.addressed,
                1.0,
            )
            * np.where(
                has_cue(REPORTED_SPEECH_WORDS, window_start, hits), self.reported, 1.0
            )
            * np.where(
                ((quotes_before_hit - quotes_before_line) % 2 == 1)
                & (quotes_before_end > quotes_before_hit),
                self.quoted,
                1.0,
            )
        )
        matches = [
            (vocabulary[token_id], match) for token_id, match in matches_by_id.items()
        ]
        return Hits(
            matches,
            np.searchsorted(tokens.first, hits, "right") - 1,
            match_indices[token_ids[hits]],
            scores,
            tokens.counts(),
        )
