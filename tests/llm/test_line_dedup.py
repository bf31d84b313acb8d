"""Test fuzzy line deduplication against a brute-force pairwise comparison. All typos are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_components,
    documents,
    apply_random_edits,
    random_words,
)
from tests.samples import make_df, collect_sorted
from tickloom.llm import edits, hamming_join
from tickloom.llm.hamming_join import HammingJoin
from tickloom.llm.line_dedup import FuzzyLineDeduplicator
from tickloom.llm.simhash import simhash
from tickloom.llm.words import TokenizedTexts

SMALL_PARTITION_DEDUP = FuzzyLineDeduplicator(
    signatures=HammingJoin(shard_rows=8), part_bytes=4_000
)


def signatures(lines: list[str]) -> np.ndarray:
    words = TokenizedTexts(lines)
    return simhash(words.hashes(), words.counts(), size=24)


def signatures_match(left: np.ndarray, right: np.ndarray) -> bool:
    if np.bitwise_count(left ^ right).sum() > 38:
        return False
    is_equal = np.tile(left == right, 2)
    return any(
        is_equal[start : start + 2].all() and is_equal[start + 2 : start + 8].any()
        for start in range(0, 24, 2)
    )


def brute_force_dedup(rows: list[tuple[int, str]]) -> list[tuple[int, str]]:
    normalised_lines = sorted(
        {
            normalised
            for _, text in rows
            for normalised in TokenizedTexts(text.split("\n")).normalised()
        }
        - {""}
    )
    candidates = (
        (a, b)
        for (a, left), (b, right) in combinations(
            zip(normalised_lines, signatures(normalised_lines)), 2
        )
        if signatures_match(left, right)
    )
    components = reference_components(
        normalised_lines,
        [
            (a, b)
            for a, b in candidates
            if 5 * edits.distance(a, b) <= max(len(a), len(b))
        ],
    )
    seen, result = set(), []
    for doc_id, text in rows:
        unique_lines = []
        for line, normalised in zip(
            text.split("\n"), TokenizedTexts(text.split("\n")).normalised()
        ):
            unique_lines += [] if normalised in seen else [line]
            seen |= components.get(normalised, set())
        result.append((doc_id, "\n".join(unique_lines)))
    return result


@pytest.mark.parametrize(
    "operator",
    [FuzzyLineDeduplicator(), SMALL_PARTITION_DEDUP],
    ids=["roomy", "crowded and cut"],
)
def test_keeps_first_line_of_each_connected_component(spark, operator):
    rng = random.Random(0)
    hot_line = random_words(rng, 50)
    chain = [random_words(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    lines = [
        apply_random_edits(rng, hot_line, rng.randrange(5)) for _ in range(90)
    ] + chain
    lines += [rng.sample(hot_line, len(hot_line)) for _ in range(5)] + [
        random_words(rng, rng.randrange(12)) for _ in range(100)
    ]
    lines = [" ".join(line) for line in rng.sample(lines, len(lines))]
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    expected = brute_force_dedup(rows)
    assert (
        collect_sorted(operator.deduplicate(documents(spark, rows)), "doc_id", "text")
        == expected
    )
    assert sum(text.count("\n") + 1 for _, text in expected) < len(set(lines)) - 50


@pytest.mark.parametrize(
    "skew", [64, 10**6], ids=["by block", "by block and extra byte"]
)
def test_hamming_join_connects_similar_signatures_and_meets_pigeonhole_bound(
    spark, monkeypatch, skew
):
    monkeypatch.setattr(hamming_join, "_USUAL_SKEW", skew)
    rng = np.random.default_rng(0)
    bases = rng.integers(0, 2, (100, 192), np.uint8)
    bit_flips = (
        [(index, 11) for index in range(50)]
        + [(index, 30) for index in range(50, 100)]
        + [(0, 6)] * 150
    )
    variants = [
        bases[index] ^ (rng.permutation(192) < num_bits)
        for index, num_bits in bit_flips
    ]
    packed = np.packbits([*bases, *variants], axis=1)
    assert all(
        signatures_match(packed[index], packed[100 + index]) for index in range(50)
    )

    signatures_df = make_df(
        spark, "node long, signature binary", enumerate(map(bytes, packed))
    )
    memberships = collect_sorted(HammingJoin(shard_rows=200).groups(signatures_df))
    components = reference_components(
        {node for membership in memberships for node in membership}, memberships
    )
    similar_pairs = [
        (bytes(left), bytes(right))
        for left, right in combinations(packed, 2)
        if signatures_match(left, right)
    ]
    assert all(right in components[left] for left, right in similar_pairs)
    assert {signature for _, signature in memberships} == {
        signature for pair in similar_pairs for signature in pair
    }


def test_handles_edge_case_rows(spark):
    long_line = " ".join(random_words(random.Random(1), 50_000))
    cases = [
        (None, "Share this!\nno id", "no id", [0]),
        (1, "SHARE   this\n\n---\nown\nOwn.", "SHARE   this\n\n---\nown", [4]),
        (2, "---\n\nshare this\r\n", "---\n\n", [2]),
        (3, None, None, []),
        (4, "", "", []),
        (5, "own", "", [0]),
        *[(6, "twice\nown", "twice", [1])] * 2,
        (7, long_line, long_line, []),
        (8, "x" + long_line + " y", "", [0]),
    ]
    docs = documents(
        spark,
        [case[:2] for case in cases],
        "removed_lines",
        "line",
        "doc",
        "node",
        "row",
    )
    actual = collect_sorted(
        FuzzyLineDeduplicator().deduplicate(docs),
        "doc_id",
        "text",
        "removed_lines",
        "line",
    )
    assert actual == [
        (doc_id, text, removed_lines, "extra")
        for doc_id, _, text, removed_lines in cases
    ]


@pytest.mark.parametrize("length, recall", [(15, 0.75), (50, 0.97)])
def test_signature_recall_for_single_word_edits(length, recall):
    rng = random.Random(2)
    pairs = [
        [
            " ".join(line := random_words(rng, length)),
            " ".join(apply_random_edits(rng, line, 1)),
        ]
        for _ in range(200)
    ]
    assert np.mean([signatures_match(*signatures(pair)) for pair in pairs]) >= recall
