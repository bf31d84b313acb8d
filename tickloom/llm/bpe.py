"""Shuffle-free byte-level BPE encoding and decoding using a tokenisation automaton.

The automaton is compiled once and broadcast. Its size depends only on the vocabulary.
"""

import json
import os
import struct
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_slices, get_bytes_and_offsets, share
from tickloom.llm.documents import sanitized_text
from tickloom.llm.token_automaton import TokenAutomaton

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenizer regex. BPE merges never cross the word boundaries it produces.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 24


@dataclass(frozen=True)
class Tokenizer:
    """A compiled vocabulary: the automaton, the arc label (bytes) of each token id, and the special token ids."""

    automaton: TokenAutomaton
    arc_labels: pa.Array
    specials: dict[str, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load and compile a ``tokenizers`` JSON file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Truncation and padding settings are ignored. Any other option that would change the token ids is rejected.
        """
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _require_plain_byte_level(spec)
        to_bytes = _make_byte_decoder()
        vocabulary = {
            to_bytes(token): token_id
            for token, token_id in spec["model"]["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        automaton = TokenAutomaton(
            vocabulary, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        )

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        labels = {token_id: token for token, token_id in vocabulary.items()}
        labels |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        return cls(
            automaton,
            pa.array(
                [labels.get(token_id, b"") for token_id in range(max(labels) + 1)]
            ),
            special_tokens,
        )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id, n_tokens, tokens``, with token ids packed as little-endian uint32.

    ``with_decoded`` adds the ``decode`` output as ``text`` in the same pass. Null or empty text yields no tokens, and
    special tokens map to their own ids. Rows are encoded independently, so duplicate rows and null ids are preserved.
    Other columns are ignored.
    """
    broadcast_encoder = share(docs.sparkSession, _Encoder(tokenizer))

    def encode_batch(batch: pa.RecordBatch) -> list:
        packed = broadcast_encoder.value.encode(batch["text"].to_pylist())
        decoded = (
            [_decode_tokens(packed, broadcast_encoder.value.tokenizer.arc_labels)]
            if with_decoded
            else []
        )
        return [
            batch["doc_id"],
            np.diff(get_bytes_and_offsets(packed)[1]) // 4,
            packed,
            *decoded,
        ]

    output_schema = "doc_id long, n_tokens long, tokens binary" + (
        ", text string" if with_decoded else ""
    )
    return map_slices(
        docs.select(F.col("doc_id").cast("long"), sanitized_text()),
        encode_batch,
        output_schema,
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each ``doc_id, tokens`` row into ``doc_id, text``.

    Null tokens decode to an empty string. Unknown ids and a truncated trailing id are skipped, and invalid UTF-8 is
    decoded as replacement characters.
    """
    labels = share(encoded.sparkSession, tokenizer.arc_labels)
    complete_ids = F.substring("tokens", 1, F.length("tokens") - F.length("tokens") % 4)
    tokens_df = encoded.select(
        F.col("doc_id").cast("long"),
        F.coalesce(complete_ids, F.lit(b"")).alias("tokens"),
    )
    output_schema = "doc_id long, text string"
    return map_slices(
        tokens_df,
        lambda batch: [batch["doc_id"], _decode_tokens(batch["tokens"], labels.value)],
        output_schema,
        "tokens",
    )


class _Encoder(dict):
    """Maps words to packed token ids, with a bounded cache of short words."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        tokens = self.tokenizer.automaton.encode(word.encode())
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed

    def encode(self, texts: list[str]) -> pa.Array:
        special_tokens = self.tokenizer.specials
        special_pattern = (
            "|".join(map(regex.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        split_on_specials = regex.compile(f"({special_pattern})").split
        find_words = regex.compile(_WORD_PATTERN).findall

        def encode_segment(segment: str) -> bytes:
            if segment in special_tokens:
                return struct.pack("<I", special_tokens[segment])
            return b"".join(
                map(self.__getitem__, find_words(segment, concurrent=False))
            )

        return pa.array(
            [b"".join(map(encode_segment, split_on_specials(text))) for text in texts],
            pa.binary(),
        )


def _decode_tokens(packed: pa.Array, arc_labels: pa.Array) -> list[str]:
    """Decode each packed token sequence by concatenating the bytes of its tokens."""
    data, offsets = get_bytes_and_offsets(packed)
    ids = data.view("<u4")
    label_bytes, label_offsets = get_bytes_and_offsets(
        arc_labels.take(pa.array(ids, mask=ids >= len(arc_labels))).fill_null(b"")
    )
    return [
        part.tobytes().decode(errors="replace")
        for part in np.split(label_bytes, label_offsets[offsets[1:-1] // 4])
    ]


def _make_byte_decoder() -> Callable[[str], bytes]:
    """Return a function that converts a vocabulary token to raw bytes.

    Vocabulary files store visible Latin-1 bytes as is, and map the rest to consecutive code points from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    table = dict(enumerate(remapped_bytes, 256))
    return lambda token: token.translate(table).encode("latin-1", "backslashreplace")


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [model.get("ignore_merges")]
    unsupported += [
        token.get(name)
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, prefix space, word marks or dropout"
        )
