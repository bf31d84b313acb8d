"""Tests for fuzzy lexicon matching, context weights and held-out accuracy. All insults and typos are synthetic."""

import os
import random

import pytest

from tests.llm.corpus import documents, edit_distance_last_row, random_words, sql
from tests.samples import make_df, collect_sorted
from tickloom.llm import queries, toxicity
from tickloom.llm.lexicon import ContextWeights, Lexicon, max_edit_distance

LABELS_SCHEMA = "doc_id long, toxic int"


def test_lexicon_matches_closest_term_within_max_edit_distance():
    rng = random.Random(0)

    def make_word(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("abé", k=rng.randint(min_length, max_length)))

    terms = [make_word(2, 11) for _ in range(40)] + [
        make_word(4, 9) + "*" for _ in range(6)
    ]
    lexicon = Lexicon(terms)
    for word in (make_word(1, 13) for _ in range(600)):
        distances = [
            (
                min(edit_distance_last_row(term[:-1], word))
                if "*" in term
                else edit_distance_last_row(term, word)[-1]
            )
            for term in terms
        ]
        candidates = [
            (distance, index)
            for index, distance in enumerate(distances)
            if distance <= max_edit_distance(terms[index])
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def test_context_weights_distinguish_quotation_from_abuse():
    expected_weights = {
        "What an id1ot": 1.0,
        "You are an IDIOT!": 1.5,
        "The witness said that idiot was shouted": 0.3,
        "A novel, “The Idiot”": 0.1,
        'The word "idiot" is old': 0.03,
        '"Fine" idiot "indeed"': 1.0,
        'An unclosed " idiot': 1.0,
        'You said "\nidiot"': 1.0,
        "you one two three four five idiot": 1.0,
    }
    hits = ContextWeights().find(Lexicon(["idiot"]), list(expected_weights))
    assert hits.texts.tolist() == list(
        range(len(expected_weights))
    ) and hits.contexts.tolist() == pytest.approx(list(expected_weights.values()))


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(1)
    insults = ["nitwit", "blockhead", "dunce"]
    toxic_docs = [random_words(rng, 40) + rng.choices(insults, k=3) for _ in range(60)]
    near_duplicates = [
        ["harmless", "rarity", *toxic_docs[0], *random_words(rng, 2)] for _ in range(15)
    ]
    clean_docs = [
        random_words(rng, 40) + ["dance"] * (index % 5 == 0) for index in range(400)
    ]
    labels = [(doc_id, int(doc_id < 75)) for doc_id in range(475)] + [
        (0, 0),
        (80, None),
        (None, 1),
        (999, 1),
        (500, 0),
    ]
    rows = [
        *enumerate(map(" ".join, toxic_docs + near_duplicates + clean_docs)),
        (500, None),
    ]
    return toxicity.fit(
        documents(spark, rows, "toxic"), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_lexicon_contains_insults_and_excludes_cooccurring_words(model):
    assert sorted(model.lexicon.terms) == ["blockhead", "dunce", "nitwit"]


def test_flags_misspelled_abuse_but_not_mentions(spark, model):
    cases = [
        (None, "you n1twit, you blokhed, you duncce", True),
        *[(1, "What a NITWIT and a dunce you are", True)] * 2,
        (2, 'The words "nitwit", "blockhead" and "dunce" are dated.', False),
        (3, "dance, dance, you dance", False),
        (4, None, False),
        (5, "", False),
        (6, "calm words " * 100_000 + "you nitwit " * 5_000, True),
    ]
    scored = collect_sorted(
        model.score(documents(spark, [case[:2] for case in cases], "score")),
        "doc_id",
        "score",
        "note",
    )
    assert [(doc_id, score >= 0.5) for doc_id, score, _ in scored] == [
        (doc_id, is_toxic) for doc_id, _, is_toxic in cases
    ]
    assert all(0 <= score <= 1 for _, score, _ in scored)


def test_seed_terms_work_without_labels(spark):
    model = toxicity.fit(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, []), seed_terms=["Nitwit*"]
    )
    scores, _ = model.judge(["you nitwits", "you knights"])
    assert scores[0] > 0.5 > scores[1]


def test_toxicity_scores_meet_held_out_precision_and_recall_targets(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(sql(data_dir, "FROM labels").to_pandas())
    )
    held_out = scored[scored["held_out"]]
    true_positives = (held_out["predicted"] & held_out["toxic"]).sum()
    assert (
        true_positives >= 0.9 * held_out["toxic"].sum()
        and true_positives >= 0.9 * held_out["predicted"].sum()
    )
