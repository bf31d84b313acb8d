"""Test contamination detection against brute-force edit distances. The benchmark items are synthetic."""

import random

from tests.llm.corpus import (
    documents,
    edit_distance_last_row,
    apply_random_edits,
    random_words,
    sql,
)
from tests.samples import fail_first_task_attempt, make_df, collect_sorted
from tickloom.llm import queries
from tickloom.llm.decontamination import BenchmarkSegmentIndex, flag_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def test_segment_index_finds_all_matches_within_max_edit_distance():
    rng = random.Random(0)
    items = [random_words(rng, length) for length in (1, 4, 5, 9, 10, 23, 70)] + [
        list("ababababababab")
    ]
    texts = [rng.choices("ab", k=30) for _ in range(20)] + [
        [],
        items[5][:12],
        items[5][12:],
    ]
    for item in items[1:] * 12:
        edited_item = apply_random_edits(rng, item, rng.randrange(len(item) // 3 + 1))
        texts.append(
            random_words(rng, rng.randrange(5))
            + edited_item
            + random_words(rng, rng.randrange(5))
        )
    distances = {
        (text_idx, item): min(edit_distance_last_row(pattern, words, anywhere=True))
        for text_idx, words in enumerate(texts)
        for item, pattern in enumerate(items)
    }
    matches = list(
        BenchmarkSegmentIndex(list(map(" ".join, items)), 0.2).search(
            list(map(" ".join, texts))
        )
    )
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) // 5
    }
    assert {
        (text_idx, item): distance for text_idx, item, distance, _, _ in matches
    } == expected
    for text_idx, item, distance, start, end in matches:
        assert (
            edit_distance_last_row(
                items[item], " ".join(texts[text_idx])[start:end].split()
            )[-1]
            == distance
        )


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    question = "Which of these rivers flows through three capitals before the sea?"
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, question),
            (1, question),
            (None, "an item without any id"),
            (2, None),
            (3, "?"),
        ],
    )
    filler = "filler " * 100_000
    rows = [
        (
            None,
            "É: WHICH of those rivers, flows through\nthree capitals before sea. Next",
        ),
        *[(1, "An item without any id")] * 2,
        (2, None),
        (3, ""),
        (4, "Which of these rivers flows nowhere?"),
        (5, filler + question),
    ]
    flagged_df = flag_contamination(
        fail_first_task_attempt(documents(spark, rows, "leaks", "start", "doc")),
        benchmark_df,
        block_bytes=110,
    )
    actual = [
        (row.doc_id, row.contaminated, list(map(tuple, row.leaks)))
        for row in flagged_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (None, True, [(1, 2, 3, 65)]),
        *[(1, True, [(None, 0, 0, 22)])] * 2,
        *((doc_id, False, []) for doc_id in (2, 3, 4)),
        (5, True, [(1, 0, len(filler), len(filler + question) - 1)]),
    ]


def test_empty_benchmark_flags_nothing(spark):
    assert collect_sorted(
        flag_contamination(
            documents(spark, [(1, "text")]), make_df(spark, BENCHMARK_SCHEMA, [])
        ),
        "contaminated",
    ) == [(False,)]


def test_query_flags_all_exact_matches_and_few_other_documents(spark, dataset):
    exact_matches = sql(
        dataset,
        "SELECT doc_id FROM documents AS d JOIN benchmark AS b ON contains(d.text, b.text)",
    )
    exact_matches = set(exact_matches["doc_id"].to_pylist())
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, dataset)
        .where("contaminated")
        .collect()
    }
    assert (
        exact_matches
        and exact_matches <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(exact_matches)
    )
