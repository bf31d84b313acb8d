"""Tests for tokenization, hashing and edit distance against reference implementations."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import edit_distance_last_row, apply_random_edits, random_words
from tickloom.llm import edits
from tickloom.llm.hashing import hash_spans
from tickloom.llm.words import TokenizedTexts

deterministic_settings = settings(database=None, deadline=None, derandomize=True)


def test_tokenization_ignores_case_whitespace_and_punctuation():
    tokenized = TokenizedTexts(["  «Élan», l'ÉTÉ 42!", "", "—", "日本go é\x00b"])
    assert tokenized.normalised() == ["élan l été 42", "", "", "日 本 go é b"]
    assert tokenized.counts().tolist() == [4, 0, 0, 5]
    assert TokenizedTexts([]).normalised() == []


def test_span_hashes_match_only_for_equal_content():
    # The Thue-Morse sequence causes collisions in every polynomial hash modulo a power of two.
    content = bytes(index.bit_count() % 2 for index in range(8_192))
    spans = [
        (start, start + length)
        for start in (*range(40), 2_048, 4_096)
        for length in (*range(1, 20), 2_048, 4_096)
    ]
    hashes = hash_spans(np.frombuffer(content, np.uint8), *np.array(spans).T)
    substrings = [content[start:end] for start, end in spans]
    assert len(set(substrings)) == len(set(hashes)) == len(set(zip(substrings, hashes)))


@deterministic_settings
@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_reference_implementation(first, second):
    assert edits.distance(first, second) == edit_distance_last_row(first, second)[-1]


@deterministic_settings
@given(
    st.text("abc", min_size=1, max_size=12),
    st.text("abc", max_size=40),
    st.integers(0, 4),
)
def test_find_best_match_returns_first_closest_substring(pattern, text, max_distance):
    row = edit_distance_last_row(pattern, text, anywhere=True)
    match = edits.find_best_match(pattern, text, max_distance)
    assert (match is None) == (min(row) > max_distance)
    if match:
        distance, start, end = match
        assert (distance, end) == (
            min(row),
            row.index(min(row)),
        ) and edit_distance_last_row(pattern, text[start:end])[-1] == distance


def test_fast_paths_agree_with_exact_edit_distance():
    rng, fast_path_hits = random.Random(0), 0
    for _ in range(200):
        words = random_words(rng, 30)
        first = " ".join(words)
        second = " ".join(apply_random_edits(rng, words, rng.randrange(6)))
        distance = edits.distance(first, second)
        assert edits.is_within(first, second, distance) and not edits.is_within(
            first, second, distance - 1
        )
        assert not edits.is_plainly_within(first, second, distance - 1)
        fast_path_hits += edits.is_plainly_within(first, second, 2 * distance)
    assert fast_path_hits > 160


@deterministic_settings
@given(st.lists(st.tuples(*[st.text("aéè語話🙂 ", max_size=12)] * 3), max_size=6))
def test_byte_level_check_never_underestimates_character_edit_distance(parts):
    first, second = (
        "".join(part[0] + part[side][:2] for part in parts) for side in (1, 2)
    )
    distance = edits.distance(first, second)
    assert edits.is_within(first, second, distance) and not edits.is_within(
        first, second, distance - 1
    )
    assert not edits.is_plainly_within(first, second, distance - 1)
