"""Test content-defined chunking and passage deduplication."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa

from tests.llm.corpus import documents, random_words, sql
from tests.samples import collect_sorted
from tickloom.llm import queries
from tickloom.llm.chunking import chunk_texts, gear_hashes
from tickloom.llm.passage_dedup import deduplicate_passages


def split_into_chunks(*texts: str) -> list[list[str]]:
    chunks_by_text = [[] for _ in texts]
    encoded = [text.encode() for text in texts]
    for text_idx, start, length, *_ in zip(*chunk_texts(pa.array(texts), radius=16)):
        chunks_by_text[text_idx].append(
            encoded[text_idx][start : start + length].decode()
        )
    return chunks_by_text


def brute_force_dedup(texts: list[str]) -> list[str]:
    seen, result = set(), []
    for chunks in split_into_chunks(*texts):
        flagged_chunks = [
            (chunk in seen or bool(seen.add(chunk)), chunk) for chunk in chunks
        ]
        runs = [
            (is_duplicate, "".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda x: x[0])
        ]
        result.append(
            "".join(
                run
                for is_duplicate, run in runs
                if not is_duplicate or len(run.encode()) < 128
            )
        )
    return result


def test_gear_hashes_match_rolling_recurrence():
    content = np.random.default_rng(0).integers(0, 256, 100).astype(np.uint8)
    rolling_hash, expected = 0, []
    for pos in range(len(content)):
        rolling_hash = (
            (rolling_hash << 2) + int(gear_hashes(content[pos : pos + 1])[0])
        ) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(content).tolist() == expected


def test_chunking_is_lossless_and_independent_of_batching():
    rng = random.Random(1)
    texts = [
        "",
        "a",
        "\0" * 40,
        "語" * 2_000,
        "ab" * 900,
        " ".join(random_words(rng, 500)),
        "",
    ]
    texts.append("".join(map(chr, rng.choices(range(0x4E00, 0x5000), k=500))))
    batch_chunks = split_into_chunks(*texts)
    assert list(map("".join, batch_chunks)) == texts and batch_chunks == [
        split_into_chunks(text)[0] for text in texts
    ]
    assert max(len(chunk.encode()) for chunks in batch_chunks for chunk in chunks) < 520


def test_insertion_changes_only_nearby_chunks():
    text = " ".join(random_words(random.Random(2), 2_000))
    before, after = split_into_chunks(
        text, "x" + text[:5_000] + " inserted " + text[5_000:]
    )
    assert (
        len(set(before) - set(after)) <= 5
        and 30 < len(text.encode()) / len(before) < 45
    )


def test_removes_duplicate_fifty_word_passages_and_keeps_short_phrases(spark):
    rng = random.Random(3)
    passages = [random_words(rng, 50) for _ in range(100)]
    phrase = random_words(rng, 12)
    texts = [
        " ".join(
            random_words(rng, rng.randrange(40))
            + passage
            + random_words(rng, 20)
            + phrase
        )
        for passage in passages * 2
    ]
    actual = collect_sorted(
        deduplicate_passages(documents(spark, enumerate(texts))),
        "doc_id",
        "text",
        "removed_bytes",
    )
    assert [text for _, text, _ in actual] == brute_force_dedup(texts)
    assert [removed_bytes > 0 for _, _, removed_bytes in actual] == [False] * 100 + [
        True
    ] * 100


def test_handles_edge_case_rows(spark):
    short_text, long_text = (
        " ".join(random_words(random.Random(length), length)) for length in (60, 80_000)
    )
    rows = [
        (None, short_text),
        (1, short_text),
        (1, short_text),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, long_text),
    ]
    deduped_df = deduplicate_passages(
        documents(spark, rows, "removed_spans", "start", "doc")
    )
    unchanged_rows = [(doc_id, text, 0, "extra") for doc_id, text in rows[1:-1]]
    expected = [
        (None, "", len(short_text.encode()), "extra"),
        *unchanged_rows,
        (5, "", len(long_text.encode()), "extra"),
    ]
    assert (
        collect_sorted(deduped_df, "doc_id", "text", "removed_bytes", "start")
        == expected
    )
    assert collect_sorted(deduplicate_passages(documents(spark, []))) == []


def test_query_matches_brute_force_dedup(spark, dataset):
    texts = sql(dataset, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    assert [
        text
        for _, text in collect_sorted(
            queries.deduplicated_passages(spark, dataset), "doc_id", "text"
        )
    ] == brute_force_dedup(texts)
