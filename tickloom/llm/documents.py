"""The document schema and key shared by the operators, and helpers for joining annotations back to documents.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Both may be null or non-unique. Together
they form the document key, so duplicate rows are one document, while rows that only share an id are distinct documents.
Documents are ordered by id, nulls last. A column added by an operator replaces any input column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["doc", "variant"]

_MAX_ID = 2**63 - 1
_BLOOM_FILTER_WORDS = 2**18


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def doc_key_exprs() -> list[Column]:
    """Return the expressions for ``DOC_KEY_COLUMNS``, which are never null."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [doc_id.alias("doc"), F.xxhash64("text").alias("variant")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and sanitized text of each row."""
    return docs.select(*doc_key_exprs(), sanitized_text())


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join ``annotations``, which must be unique on ``DOC_KEY_COLUMNS``. Unmatched documents get nulls."""
    added_columns = [
        name for name in annotations.columns if name not in DOC_KEY_COLUMNS
    ]
    joined = docs.select(*doc_key_exprs(), F.struct("*").alias("row")).join(
        annotations, DOC_KEY_COLUMNS, "left"
    )
    return joined.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in added_columns
        ),
        *added_columns
    )


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Filter ``probe_df``, without shuffling it, to rows whose ``join_keys`` may be in ``build_df``.

    Use before an exact join to drop most non-matching rows early. There are no false negatives. Only a fixed-size
    Bloom filter is broadcast, so the false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = build_df.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(bitmask).alias("bloom_bits")
    )
    might_contain = (word_index == F.col("bloom_word")) & (
        F.col("bloom_bits").bitwiseAND(bitmask) == bitmask
    )
    return probe_df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
