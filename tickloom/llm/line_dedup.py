"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised to their lower-case words, and exact duplicates are collapsed first. The distinct lines are joined
on the blocks of their SimHash signatures, text is fetched and verified only for those with a close signature, and each
connected component keeps its first occurrence. See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web
Crawling" (2007).
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import edits
from tickloom.llm.batches import (
    runs_to_binary,
    map_slices,
    lengths_to_segment_ids,
    concat_ranges,
)
from tickloom.llm.documents import (
    DOC_KEY_COLUMNS,
    join_annotations,
    select_keyed_texts,
    doc_key_exprs,
    bloom_prefilter,
    sanitized_text,
)
from tickloom.llm.expressions import bind, index_sequence
from tickloom.llm.hamming_join import HammingJoin
from tickloom.llm.hashing import hash_spans
from tickloom.llm.linking import CandidateGroups
from tickloom.llm.simhash import simhash
from tickloom.llm.words import TokenizedTexts
from tickloom.sources.workspace import materialize

_LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line"]

# Fixed per-line overhead, added to the line's word bytes when sizing tiles.
_LINE_WEIGHT = 500


@dataclass(frozen=True)
class FuzzyLineDeduplicator:
    """Deduplicates lines that ``signatures`` finds close and that have ``1 - edits / max length >= min_similarity``.

    ``part_bytes`` only controls how much text a task verifies at a time.
    """

    min_similarity: float = 0.8
    signatures: HammingJoin = HammingJoin()
    part_bytes: int = 2**20

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from each row's ``text`` and list their zero-based indices in ``removed_lines``.

        Lines are split on line feeds. A line without letters or digits is never removed, a null text stays null, and a
        text with all its lines removed becomes empty. Duplicate rows count as one document and keep the same lines.
        Other columns pass through, and empty input returns no rows.
        """
        schema = "doc long, variant long, line int, node binary, signature binary, word_bytes int"
        lines = materialize(
            map_slices(select_keyed_texts(docs), self._fingerprint, schema)
        )
        by_fingerprint = lines.groupBy("node", "signature", "word_bytes")
        distinct_lines = materialize(
            by_fingerprint.agg(
                F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        roots = materialize(
            self._candidates(docs, distinct_lines).components(self._merge)
        )

        has_duplicates = F.col("copies") > 1
        candidates = distinct_lines.where(has_duplicates).union(
            bloom_prefilter(distinct_lines.where(~has_duplicates), roots, ["node"])
        )
        duplicate_nodes = candidates.join(roots, "node", "left").where(
            has_duplicates | F.col("root").isNotNull()
        )
        duplicate_nodes = materialize(
            duplicate_nodes.select(
                "node", "first", F.coalesce("root", "node").alias("root")
            )
        )
        canonical_lines = duplicate_nodes.join(
            materialize(
                duplicate_nodes.groupBy("root").agg(F.min("first").alias("keeper"))
            ),
            "root",
        )
        occurrences = bloom_prefilter(lines, duplicate_nodes, ["node"]).join(
            canonical_lines, "node"
        )
        duplicates_by_doc = occurrences.where(
            F.struct(*_LINE_KEY_COLUMNS) != F.col("keeper")
        ).groupBy(*DOC_KEY_COLUMNS)
        removals = materialize(
            duplicates_by_doc.agg(
                F.sort_array(F.collect_set("line")).alias("removed_lines")
            )
        )

        def rebuild_text(all_lines: Column) -> Column:
            retained_indices = F.array_except(
                index_sequence(F.size(all_lines)), "removed_lines"
            )
            return F.array_join(
                F.transform(retained_indices, lambda index: all_lines[index]), "\n"
            )

        text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
            bind(F.split("text", "\n"), rebuild_text)
        )
        removed_lines = F.coalesce("removed_lines", F.array())
        return join_annotations(docs, removals).withColumns(
            {"text": text, "removed_lines": removed_lines}
        )

    def _fingerprint(self, batch: pa.RecordBatch) -> list:
        """Return the key, 128-bit digest, SimHash signature and total word bytes of every line that has words."""
        lines = pc.split_pattern(batch["text"], "\n")
        n_lines = lines.value_lengths().to_numpy()
        tokens = TokenizedTexts(lines.flatten())
        hashes = tokens.hashes()
        nonempty_lines = np.flatnonzero(tokens.counts())
        starts = tokens.first[nonempty_lines]
        ends = tokens.first[nonempty_lines + 1]
        digests = np.stack(
            [hash_spans(hashes, starts, ends, seed) for seed in (1, 2)], axis=1
        )
        return [
            *(
                batch[name].take(lengths_to_segment_ids(n_lines)[nonempty_lines])
                for name in DOC_KEY_COLUMNS
            ),
            concat_ranges(0, n_lines)[nonempty_lines],
            runs_to_binary(digests),
            runs_to_binary(simhash(hashes, ends - starts, self.signatures.size)),
            np.add.reduceat(tokens.ends - tokens.starts, starts),
        ]

    def _candidates(
        self, docs: DataFrame, distinct_lines: DataFrame
    ) -> CandidateGroups:
        signature_groups = materialize(self.signatures.groups(distinct_lines))
        weight = (F.col("word_bytes") + _LINE_WEIGHT).alias("weight")
        members = bloom_prefilter(distinct_lines, signature_groups, ["signature"]).join(
            signature_groups, "signature"
        )
        members = members.select(
            "group", "node", "first.*", weight, F.col("copies").alias("centrality")
        )

        def fetch_items(requested: DataFrame) -> DataFrame:
            candidate_docs = bloom_prefilter(
                docs.select(*doc_key_exprs(), "text"), requested, ["doc"]
            )
            lines = candidate_docs.select(
                *DOC_KEY_COLUMNS,
                F.posexplode(F.split(sanitized_text(), "\n")).alias("line", "text")
            )
            texts = bloom_prefilter(lines, requested, _LINE_KEY_COLUMNS).dropDuplicates(
                _LINE_KEY_COLUMNS
            )
            node_texts = texts.join(
                requested.select(*_LINE_KEY_COLUMNS, "node").dropDuplicates(
                    _LINE_KEY_COLUMNS
                ),
                _LINE_KEY_COLUMNS,
            )
            return map_slices(
                node_texts.select("node", "text"),
                self._prepare,
                "node binary, item binary",
            )

        return CandidateGroups(members, fetch_items, self.part_bytes)

    def _prepare(self, batch: pa.RecordBatch) -> list:
        """Encode each line as its signature followed by its normalised text."""
        tokens = TokenizedTexts(batch["text"])
        signatures = simhash(tokens.hashes(), tokens.counts(), self.signatures.size)
        return [
            batch["node"],
            [
                bytes(signature) + line.encode()
                for signature, line in zip(signatures, tokens.normalised())
            ],
        ]

    def _merge(self, items: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Merge most matching lines with a cheap check, then use exact edit distance between remaining components."""
        signature_size, items = self.signatures.size, items.to_pylist()
        signatures = [int.from_bytes(item[:signature_size], "little") for item in items]
        texts = [item[signature_size:].decode() for item in items]

        def is_match(
            is_within_distance: Callable[[str, str, int], bool], a: int, b: int
        ) -> bool:
            if not self.signatures.is_close(signatures[a] ^ signatures[b]):
                return False
            max_length = max(len(texts[a]), len(texts[b]))
            return is_within_distance(
                texts[a],
                texts[b],
                int(round((1 - self.min_similarity) * max_length, 6)),
            )

        members_by_label = {}
        for index, label in enumerate(labels.tolist()):
            members_by_label.setdefault(label, []).append(index)
        groups = _merge_linked_groups(
            members_by_label.values(), partial(is_match, edits.is_plainly_within)
        )
        for members in _merge_linked_groups(groups, partial(is_match, edits.is_within)):
            labels[members] = members[0]
        return labels


def _merge_linked_groups(
    groups: Iterable[list[int]], is_match: Callable[[int, int], bool]
) -> list[list[int]]:
    """Merge groups connected by a matching pair. The check stops at the first match, so most pairs are skipped."""
    merged = []
    for group in sorted(groups, key=len, reverse=True):
        matched, unmatched = [], []
        for component in merged:
            (
                matched
                if any(is_match(a, b) for a in group for b in component)
                else unmatched
            ).append(component)
        merged = [*unmatched, list(chain(*matched, group))]
    return merged
