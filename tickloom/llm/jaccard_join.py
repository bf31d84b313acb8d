"""Exact Jaccard similarity self-join on word shingles, with near duplicates clustered into connected components.

1. A statistics pass over all documents finds the frequent shingles, which are sorted last in every set.
2. Prefix filtering: two similar sets share several shingles near the start of that order, so only the prefixes are
   shuffled. Each posting list (the sets that share a shingle) is assigned to a candidate group keyed by one of its
   sets. Frequent shingles get their group from the statistics pass, so their posting lists are never built.
3. Each group is joined in tiles of bounded size by ``set_index``, with block skipping and result reuse.

Shingles are compared by 64-bit hashes, and identical texts are compared only once. A null text, or one without words,
has an empty set and matches nothing. Duplicate rows get the same result, and empty input returns no rows.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    map_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_bounds,
    share,
)
from tickloom.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    doc_key_exprs,
    bloom_prefilter,
    sanitized_text,
)
from tickloom.llm.hashing import HashLookup, mix64
from tickloom.llm.linking import CandidateGroups
from tickloom.llm.set_index import SetIndex, ceil_fraction
from tickloom.llm.shingles import shingle_sets
from tickloom.sources.workspace import materialize

# The statistics pass only counts a shingle in slices where at least this many texts contain it.
_CENSUS_SLICE_BYTES, _CENSUS_MIN_TEXTS = 2**21, 3


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    The other settings only affect how work is distributed: ``frequent_shingles`` caps the number of frequent shingles
    to broadcast, and ``part_shingles`` is the number of shingles per partition of a large group.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    frequent_shingles: int = 250_000
    part_shingles: int = 400_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (minimum doc id) and ``component_size``."""
        return self._grouped(docs).select(
            "doc_id", "n_shingles", "component_id", "component_size"
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to a single row per component, keeping the first document with all its columns."""
        duplicate_keys = materialize(
            self._grouped(docs)
            .where(F.struct(*DOC_KEY_COLUMNS) != F.col("first"))
            .select(*DOC_KEY_COLUMNS)
        )
        rows = docs.select(*doc_key_exprs(), F.struct("*").alias("row")).dropDuplicates(
            DOC_KEY_COLUMNS
        )
        return rows.join(duplicate_keys, DOC_KEY_COLUMNS, "left_anti").select("row.*")

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return matching pairs of distinct texts as ``doc_a <= doc_b, similarity``, using each text's minimum id."""
        shingle_stats = self._census(docs)
        node_doc_ids = materialize(
            shingle_stats.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        )
        edges = self._candidates(docs, shingle_stats).links(self._compare)
        doc_pairs = edges.join(node_doc_ids.toDF("a", "one"), "a").join(
            node_doc_ids.toDF("b", "other"), "b"
        )
        ids = F.array_sort(F.array("one", "other"))
        return doc_pairs.select(
            ids[0].alias("doc_a"),
            ids[1].alias("doc_b"),
            F.col("measure").alias("similarity"),
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        shingle_stats = self._census(docs)
        roots = self._candidates(docs, shingle_stats).components(self._merge)
        rows = (
            shingle_stats.drop("repeats")
            .join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )
        rows = materialize(rows.drop("node"))
        by_root = rows.where(F.col("n_shingles") > 0).groupBy("root")
        component_stats = by_root.agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
            F.min("doc_id").alias("least"),
            F.count("*").alias("size"),
        )
        return rows.join(
            materialize(component_stats.where(F.col("size") > 1)), "root", "left"
        ).withColumns(
            {
                "component_id": F.coalesce("least", "doc_id"),
                "component_size": F.coalesce("size", F.lit(1)),
            }
        )

    def _census(self, docs: DataFrame) -> DataFrame:
        """Count each row's shingles. The first row of a slice also holds its frequent shingles in ``repeats``."""
        repeat_type = "struct<shingle: long, texts: long, group: long>"

        def count_shingles(batch: pa.RecordBatch) -> list:
            shingles, sizes = shingle_sets(batch["text"], self.shingle_words)
            order = np.argsort(shingles)
            bounds = run_bounds(shingles[order])
            starts, counts = bounds[:-1], np.diff(bounds)
            min_variants = np.minimum.reduceat(
                np.repeat(batch["variant"].to_numpy(), sizes)[order], starts
            )
            fields = [
                values[counts >= _CENSUS_MIN_TEXTS]
                for values in (
                    shingles[order[starts]].view(np.int64),
                    counts,
                    min_variants,
                )
            ]
            repeats = pa.StructArray.from_arrays(fields, ["shingle", "texts", "group"])
            return [
                *batch.columns[:-1],
                sizes,
                pa.ListArray.from_arrays([0] + [len(repeats)] * len(batch), repeats),
            ]

        texts = docs.select(
            *doc_key_exprs(),
            F.col("doc_id").cast("long"),
            _text_node_id(),
            sanitized_text(),
        )
        schema = f"doc long, variant long, doc_id long, node binary, n_shingles long, repeats array<{repeat_type}>"
        return materialize(
            map_slices(texts, count_shingles, schema, slice_bytes=_CENSUS_SLICE_BYTES)
        )

    def _candidates(self, docs: DataFrame, shingle_stats: DataFrame) -> CandidateGroups:
        by_shingle = Window.partitionBy("shingle")
        min_variant = F.min("variant").over(by_shingle)
        max_variant = F.max("variant").over(by_shingle)
        postings = self._prefixes(docs, shingle_stats).withColumn(
            "group",
            F.coalesce("group", F.when(min_variant != max_variant, min_variant)),
        )
        by_group = postings.where(F.col("group").isNotNull()).groupBy(
            "variant", "group"
        )
        memberships = by_group.agg(
            F.sum("lists").alias("lists"), F.min("position").alias("position")
        )

        # Prune incidental candidates: drop each set from its lowest-overlap groups, up to its posting list slack.
        by_set = Window.partitionBy("variant")
        size = F.col("n_shingles")
        membership_stats = memberships.join(
            shingle_stats.select("variant", "node", "n_shingles").distinct(), "variant"
        ).withColumns(
            {
                "so_far": F.sum("lists").over(by_set.orderBy("lists", "group")),
                "elsewhere": F.sum("lists").over(by_set) - F.col("lists"),
            }
        )
        candidates = membership_stats.where(
            F.col("so_far") * self._shingles_per_spare > size
        )

        # Unshared shingles that sort before a group's posting lists occur in no other member. Templated pages or near
        # duplicates with too much unique content can therefore be pruned without pairwise comparison.
        n_unshared = F.greatest(F.col("position") - F.col("elsewhere"), F.lit(0))

        def can_reach_threshold(union_size: Column) -> Column:
            return (
                (size - n_unshared) * self._threshold.denominator
                >= union_size * self._threshold.numerator
            )

        centrality = F.struct((-n_unshared).alias("minus_own"), "lists")
        members = candidates.where(can_reach_threshold(size)).withColumns(
            {"weight": size, "centrality": centrality}
        )
        candidate_filter = can_reach_threshold(
            F.greatest(
                size - F.col("top_centrality.minus_own"),
                n_unshared + F.col("least_weight"),
            )
        )

        def fetch_items(requested: DataFrame) -> DataFrame:
            texts = bloom_prefilter(select_keyed_texts(docs), requested, ["variant"])
            items = texts.select(
                _text_node_id(), F.col("text").alias("item")
            ).dropDuplicates(["node"])
            return items.join(requested, "node", "left_semi")

        return CandidateGroups(
            members, fetch_items, self.part_shingles, candidate_filter
        )

    @property
    def _shingles_per_spare(self) -> int:
        """Shingles per unit of slack. Each unit allows a set to be dropped from one of its posting lists."""
        return int(40 / self._threshold)

    def _prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Size prefixes so matches share more posting lists than a set and its largest possible match can drop."""
        max_match_sizes = (
            sizes * self._threshold.denominator // self._threshold.numerator
        )
        slack = (
            sizes // self._shingles_per_spare
            + max_match_sizes // self._shingles_per_spare
        )
        return np.minimum(
            sizes - ceil_fraction(self._threshold, sizes) + slack + 1, sizes
        )

    def _prefixes(self, docs: DataFrame, shingle_stats: DataFrame) -> DataFrame:
        """For each prefix, return one row per rare shingle and one row per ``group`` of frequent shingles."""
        totals = (
            shingle_stats.select(F.inline("repeats"))
            .groupBy("shingle")
            .agg(F.sum("texts"), F.min("group"))
        )
        top_shingles = (
            totals.toDF("shingle", "texts", "group")
            .orderBy(F.desc("texts"), "shingle")
            .limit(self.frequent_shingles)
        )
        hashes, counts, groups = (
            column.to_numpy() for column in top_shingles.toArrow().columns
        )
        order = np.argsort(hashes.view(np.uint64))
        frequent_broadcast = share(
            docs.sparkSession,
            (HashLookup(hashes.view(np.uint64)[order]), counts[order], groups[order]),
        )

        def extract_prefixes(batch: pa.RecordBatch) -> list:
            lookup, frequent_counts, frequent_groups = frequent_broadcast.value
            shingles, sizes = shingle_sets(batch["text"], self.shingle_words)
            counts, groups = np.zeros((2, len(shingles)), np.int64)
            found, lookup_indices = lookup.find(shingles)
            counts[found], groups[found] = (
                frequent_counts[lookup_indices],
                frequent_groups[lookup_indices],
            )

            lengths = self._prefix_lengths(sizes)
            prefixes = np.argsort(
                lengths_to_segment_ids(sizes) << 40 | counts, kind="stable"
            )[concat_ranges(lengths_to_offsets(sizes)[:-1], lengths)]
            keys = shingles[prefixes]
            groups = groups[prefixes]
            is_rare = counts[prefixes] == 0
            # Positions are only used to prune large groups, so rare shingles get 0 to save space.
            set_ids = lengths_to_segment_ids(lengths)
            positions = np.where(is_rare, 0, concat_ranges(0, lengths))

            rare = np.flatnonzero(is_rare)
            frequent = np.flatnonzero(~is_rare)
            frequent = frequent[np.lexsort((groups[frequent], set_ids[frequent]))]
            bounds = run_bounds(set_ids[frequent], groups[frequent])
            rows = np.concatenate([rare, frequent[bounds[:-1]]])
            posting_counts = np.concatenate(
                [np.ones(len(rare), np.int64), np.diff(bounds)]
            )

            # Salt the keys of rows that already have a group to avoid partition skew.
            keys[frequent] += mix64(
                sum(batch[name].to_numpy() for name in DOC_KEY_COLUMNS).view(np.uint64)
            )[set_ids[frequent]]
            assigned_groups = pa.array(groups[rows], mask=is_rare[rows])
            return [
                keys[rows].view(np.int64),
                batch["variant"].take(set_ids[rows]),
                assigned_groups,
                posting_counts,
                positions[rows],
            ]

        schema = "shingle long, variant long, group long, lists int, position int"
        return map_slices(select_keyed_texts(docs), extract_prefixes, schema)

    def _merge(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Merge labels of matching texts. Edges within the hub's component are redundant, so skip its other sets."""
        index = SetIndex(*shingle_sets(texts, self.shingle_words), self._threshold)
        order = index.most_central_first()
        hub = order[np.argmax(np.bincount(labels)[labels[order]])]
        results = index.answers(
            order.tolist(), lambda i: i == hub or labels[i] != labels[hub]
        )
        for set_id, matches, _ in results:
            should_merge = np.zeros(len(labels), bool)
            should_merge[labels[matches]] = True
            labels[should_merge[labels]] = labels[set_id]
        return labels

    def _compare(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        index = SetIndex(*shingle_sets(texts, self.shingle_words), self._threshold)
        edges = []
        for set_id, matches, overlaps in index.answers(
            index.most_central_first().tolist()
        ):
            similarity = overlaps / (
                index.sizes[set_id] + index.sizes[matches] - overlaps
            )
            has_higher_id = matches > set_id
            edges.append(
                (
                    np.full(has_higher_id.sum(), set_id),
                    matches[has_higher_id],
                    similarity[has_higher_id],
                )
            )
        return tuple(map(np.concatenate, zip(*edges)))


def _text_node_id() -> Column:
    """Return the SHA-256 digest of the sanitized text, so that identical texts share a node id."""
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("node")
