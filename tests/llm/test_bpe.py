"""Test the token automaton against a reference BPE implementation, and the encoder against the tokenizers library."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from tests.llm.corpus import documents, get_executed_plan, sql
from tests.samples import make_df, collect_sorted
from tickloom.llm import bpe, queries
from tickloom.llm.token_automaton import TokenAutomaton

EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's   they'll\t\tDON'T \n\n x  ",
    "<|endoftext|> a<|endoftext|><|endoftext|>b <|endoftext",
    "日本語のテキスト 🙂👩‍👩‍👧 é ½ ٣٤ \x00\x1c\x1f \x85\xa0 ﻿᠎ end",
    "a" * 20_001,
    "=" * 999 + "0" * 1_000 + " " * 333,
    "".join(random.Random(0).choices("abeinrst", k=30_000)),
    "".join(map(chr, random.Random(1).choices(range(0x3000), k=5_000))),
    "many words in a very long text " * 20_000,
]


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE))
    )


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file()


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for merge in merges:
        pos = 0
        while pos < len(tokens):
            if tuple(tokens[pos : pos + 2]) == merge:
                tokens[pos : pos + 2] = [b"".join(merge)]
            pos += 1
    return tokens


def test_automaton_matches_reference_bpe_for_random_merges():
    rng = random.Random(2)
    for _ in range(150):
        tokens, merges = [b"a", b"b", b"c"][: rng.randint(1, 3)], []
        for _ in range(14):
            if (
                b"".join(merge := (rng.choice(tokens), rng.choice(tokens)))
                not in tokens
            ):
                tokens.append(b"".join(merge))
                merges.append(merge)
        vocabulary = {
            token: token_id
            for token_id, token in enumerate(
                {*tokens, *(bytes([byte]) for byte in range(256))}
            )
        }
        automaton = TokenAutomaton(vocabulary, merges)
        for word in (
            b"".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(20)
        ):
            assert automaton.encode(word) == [
                vocabulary[token] for token in reference_bpe_merge(word, merges)
            ]


def test_edge_case_texts_match_library_ids_and_round_trip(spark, tokenizer, library):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (98, None),
        (99, "twice"),
        (99, "twice"),
    ]
    encoded_df = bpe.encode(documents(spark, rows, "tokens", "n_tokens"), tokenizer)
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert collect_sorted(encoded_df) == [
        (doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected
    ]
    assert collect_sorted(bpe.decode(encoded_df, tokenizer)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_decode_matches_library_for_arbitrary_ids(spark, tokenizer, library):
    ids = [*random.Random(3).choices(range(400), k=500), 50_256, 60_000]
    tokens_df = make_df(
        spark,
        "doc_id long, tokens binary",
        [(1, pack_token_ids(ids)), (2, None), (3, pack_token_ids([64]) + b"\x01")],
    )
    assert collect_sorted(bpe.decode(tokens_df, tokenizer)) == [
        (1, library.decode(ids, skip_special_tokens=False)),
        (2, ""),
        (3, "a"),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert collect_sorted(bpe.encode(documents(spark, []), tokenizer)) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_digests_query_matches_library(spark, small_dataset, library):
    expected = []
    for row in sql(small_dataset, "FROM documents ORDER BY doc_id").to_pylist():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted(queries.token_digests(spark, small_dataset)) == expected
