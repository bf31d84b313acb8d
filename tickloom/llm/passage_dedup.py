"""Deduplicate passages across a corpus using the digests of content-defined chunks.

Only digests and positions are shuffled to find duplicates. To handle skew, a digest that many documents share is
pre-aggregated within each task, and joined back in a way that lets Spark split skewed partitions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_slices
from tickloom.llm.chunking import chunk_texts
from tickloom.llm.documents import (
    DOC_KEY_COLUMNS,
    join_annotations,
    select_keyed_texts,
    bloom_prefilter,
    sanitized_text,
)
from tickloom.llm.expressions import bind
from tickloom.sources.workspace import materialize

_DIGEST_COLUMNS = ["digest", "digest_tail"]


def deduplicate_passages(
    docs: DataFrame, min_bytes: int = 128, chunk_bytes: int = 32
) -> DataFrame:
    """Remove duplicate passages from ``text``, adding ``removed_spans`` (UTF-8 byte offsets) and ``removed_bytes``.

    A duplicate is a run of chunks totalling at least ``min_bytes`` that all occur in an earlier document or earlier in
    the same one, so the first occurrence is kept. Chunks average a little over ``chunk_bytes``, and about one is left
    at each end of a duplicate passage. The defaults detect passages from about 250 bytes, or 40 words.

    A null text stays null, and a fully duplicated text becomes empty. Duplicate rows count as one document and keep the
    same text. Other columns pass through, and empty input returns no rows.
    """
    if min_bytes < 1 or chunk_bytes < 4:
        raise ValueError("A repeat needs at least 1 byte, and a chunk at least 4")

    def chunk_batch(batch: pa.RecordBatch) -> list:
        row_indices, starts, lengths, digests, digest_tails = chunk_texts(
            batch["text"], chunk_bytes // 2
        )
        return [
            *(batch[name].take(row_indices) for name in DOC_KEY_COLUMNS),
            starts,
            lengths,
            digests.view(np.int64),
            digest_tails.astype(np.int32),
        ]

    schema = (
        "doc long, variant long, start int, length int, digest long, digest_tail int"
    )
    chunks = materialize(map_slices(select_keyed_texts(docs), chunk_batch, schema))
    chunk_key = F.struct(*DOC_KEY_COLUMNS, "start")
    duplicate_digests = materialize(
        chunks.groupBy("digest").count().where(F.col("count") > 1).select("digest")
    )
    candidates = bloom_prefilter(chunks, duplicate_digests, ["digest"])
    first_occurrences = candidates.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(chunk_key).alias("first"), F.count("*").alias("copies")
    )
    duplicate_chunks = candidates.join(
        materialize(first_occurrences.where(F.col("copies") > 1)), _DIGEST_COLUMNS
    ).where(chunk_key != F.col("first"))

    spans = F.sort_array(
        F.collect_set(
            F.struct("start", (F.col("start") + F.col("length")).alias("end"))
        )
    )
    spans_to_remove = F.filter(
        bind(spans, _merge_adjacent_spans),
        lambda span: span["end"] - span["start"] >= min_bytes,
    )
    removals = materialize(
        duplicate_chunks.groupBy(*DOC_KEY_COLUMNS).agg(
            spans_to_remove.alias("removed_spans")
        )
    )

    removed_spans = F.coalesce("removed_spans", F.array())
    return join_annotations(
        docs, removals.where(F.size("removed_spans") > 0)
    ).withColumns(
        {
            "text": F.when(F.col("removed_spans").isNull(), F.col("text")).otherwise(
                _remove_spans(removed_spans)
            ),
            "removed_spans": removed_spans,
            "removed_bytes": F.aggregate(
                removed_spans,
                F.lit(0),
                lambda total, span: total + span["end"] - span["start"],
            ),
        }
    )


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge adjacent spans in an array sorted by start offset."""

    def outer_bounds(field: str, neighbour_field: str, offset: int) -> Column:
        return F.filter(
            spans,
            lambda span, index: ~F.get(spans, index + offset)[
                neighbour_field
            ].eqNullSafe(span[field]),
        )[field]

    starts = outer_bounds("start", "end", -1)
    ends = outer_bounds("end", "start", 1)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(spans: Column) -> Column:
    def rebuild_text(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(segments, "")

    return bind(sanitized_text().cast("binary"), rebuild_text)
