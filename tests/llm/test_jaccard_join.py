"""Test the Jaccard join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    reference_components,
    documents,
    apply_random_edits,
    random_words,
    sql,
)
from tests.samples import collect_sorted
from tickloom.llm import queries, queries_sql
from tickloom.llm.jaccard_join import JaccardJoin
from tickloom.llm.set_index import SetIndex

# These low limits split every cluster across partitions and leave most repeated shingles out of the broadcast.
SMALL_PARTITION_JOIN = JaccardJoin(
    shingle_words=3, threshold=0.8, frequent_shingles=100, part_shingles=600
)


def make_shingles(text: str | None, length: int = 3) -> set:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return (
        {
            tuple(words[start : start + length])
            for start in range(max(len(words) - length + 1, 1))
        }
        if words
        else set()
    )


def jaccard(a: set, b: set) -> Fraction:
    return Fraction(len(a & b), len(a | b) or 1)


def make_edge_case_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(0)
    base = random_words(rng, 120)
    passage = random_words(rng, 60)
    long_doc = random_words(rng, 60_000)
    texts = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(60)] + [
        base
    ] * 30
    texts += [passage + random_words(rng, rng.randrange(2, 25)) for _ in range(40)]
    texts += [long_doc[start : start + 100] for start in range(0, 200, 10)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
    ]
    texts += [
        long_doc[500:510],
        long_doc[500:512],
        long_doc[600:609],
        long_doc[600:611],
    ]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one\x0b",
        "É",
        "é",
        "a b",
        "A\r\nB",
        "a b\xa0",
        "x x x x x",
        "x x x",
    ]
    texts = [*map(" ".join, texts), *edge_cases]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.fixture(scope="module")
def links() -> dict[tuple[int, int], Fraction]:
    shingles = {doc_id: make_shingles(text) for doc_id, text in make_edge_case_rows()}
    candidates = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if len(shingles[a]) < 2 * len(shingles[b]) < 4 * len(shingles[a])
    )
    return {
        (a, b): similarity
        for a, b in candidates
        if (similarity := jaccard(shingles[a], shingles[b])) >= Fraction(4, 5)
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 10), Fraction(3, 5), Fraction(17, 20), Fraction(1)]
)
def test_set_index_returns_exact_results_without_probing_every_set(
    threshold, monkeypatch
):
    rng = random.Random(1)
    bases = [rng.sample(range(150), size) for size in (1, 3, 20, 40, 42, 90)]
    sets = [
        set(base[rng.randrange(4) :] + rng.sample(range(150), rng.randrange(3))) or {0}
        for base in bases * 20
    ]
    elements = np.array([element for members in sets for element in members], np.uint64)
    index = SetIndex(elements, np.array(list(map(len, sets))), threshold)
    probed_ids = []
    monkeypatch.setattr(
        index,
        "_probe",
        lambda set_id, probe=index._probe: probed_ids.append(set_id) or probe(set_id),
    )
    actual = {
        set_id: dict(zip(match_ids, overlaps))
        for set_id, match_ids, overlaps in index.answers(index.most_central_first())
    }
    assert actual == {
        set_id: {
            other_id: len(query & other)
            for other_id, other in enumerate(sets)
            if jaccard(query, other) >= threshold
        }
        for set_id, query in enumerate(sets)
    }
    assert len(probed_ids) < 0.7 * len(sets)


def test_components_match_reference_for_large_clusters_chains_and_edge_cases(
    spark, links
):
    rows = make_edge_case_rows()
    components = reference_components(dict(rows), links)
    expected = [
        (
            doc_id,
            len(make_shingles(text)),
            min(components[doc_id]),
            len(components[doc_id]),
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted(
            SMALL_PARTITION_JOIN.components(
                documents(spark, rows, "node", "group", "n_shingles", "doc")
            )
        )
        == expected
    )


def test_returns_all_similar_pairs_of_distinct_texts(spark, links):
    rows = make_edge_case_rows()
    canonical_ids = set({text: doc_id for doc_id, text in reversed(rows)}.values())
    expected = sorted(
        (a, b, float(similarity))
        for (a, b), similarity in links.items()
        if {a, b} <= canonical_ids
    )
    assert (
        collect_sorted(SMALL_PARTITION_JOIN.pairs(documents(spark, rows))) == expected
    )


def test_prunes_templated_pages_below_similarity_threshold(spark, monkeypatch):
    rng = random.Random(2)
    template = random_words(rng, 85)
    pages = [
        " ".join([*template, *(f"{word}{page}" for word in random_words(rng, 15))])
        for page in range(200)
    ]
    monkeypatch.setattr(JaccardJoin, "_merge", None)
    components_df = JaccardJoin(shingle_words=3).components(
        documents(spark, enumerate(pages))
    )
    assert collect_sorted(components_df, "component_id") == [
        (page,) for page in range(200)
    ]


def test_keeps_one_document_per_cluster_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (None, "d e f"),
        (5, "A B C"),
        (5, "g h i"),
        (6, "j"),
        (6, "j"),
        (7, None),
        (8, None),
    ]
    deduped_df = JaccardJoin().keep_one(documents(spark, rows, "doc", "variant", "row"))
    expected = [
        (None, "d e f"),
        (5, "A B C"),
        (5, "g h i"),
        (6, "j"),
        (7, None),
        (8, None),
    ]
    assert collect_sorted(deduped_df) == [(*row, *["extra"] * 4) for row in expected]


def test_query_matches_reference_sql(spark, small_dataset):
    expected = sql(small_dataset, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, small_dataset), expected)
