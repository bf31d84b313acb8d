"""Verify candidate groups of any size in tasks of bounded size, without materializing their pairs.

A similarity operator generates candidate groups such that any two matching items share one. A group that fits in a tile
is compared in one task. A larger one is split into small, overlapping partitions, with its most central member
replicated to each, which connects a cluster of near duplicates at linear cost. Members still outside the group's
largest component are compared with all other members in a second pass of tiles, so no connectivity is lost.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_groups, run_bounds
from tickloom.llm.documents import bloom_prefilter
from tickloom.llm.expressions import index_sequence, hash_partition_id
from tickloom.operators.graph import components
from tickloom.sources.workspace import materialize

# Takes a tile's items and their component labels, and returns labels with the components of matching items merged. A
# label is the index of one of the items in its component.
MergeFn = Callable[[pa.Array, np.ndarray], np.ndarray]

# Takes a tile's items, and returns both item indices and a score for every matching pair.
CompareFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Groups with more members than this are split. First-pass partitions only need to establish connectivity, so they are
# small, unless that would create more partitions than a cluster can use.
_MAX_UNSPLIT_MEMBERS = 256
_PART_MEMBERS, _ENOUGH_PARTS = 32, 20_000


class CandidateGroups:
    """Verifies the candidate groups of a similarity join.

    ``members`` has one row per ``group`` and binary ``node``, with its positive ``weight`` and its ``centrality``.
    ``fetch_items`` takes a subset of those rows and returns one row per node, with the ``item`` to compare. The total
    item weight per task is at most about twice ``partition_weight``. ``candidate_filter`` can prune members by their
    own columns and by the ``top_centrality`` and ``least_weight`` of their group.
    """

    def __init__(
        self,
        members: DataFrame,
        fetch_items: Callable[[DataFrame], DataFrame],
        partition_weight: int,
        candidate_filter: Column | str = "true",
    ):
        members = materialize(members)
        size = F.count("*")
        partitions_by_weight = F.ceil(F.sum("weight") / partition_weight)
        partitions_by_size = F.least(F.ceil(size / _PART_MEMBERS), F.lit(_ENOUGH_PARTS))
        should_split = (partitions_by_weight > 1) | (size > _MAX_UNSPLIT_MEMBERS)
        groups = members.groupBy("group").agg(
            size.alias("n_members"),
            F.when(should_split, F.greatest(partitions_by_weight, partitions_by_size))
            .otherwise(1)
            .alias("parts"),
            F.max(F.struct("centrality", "node"))["node"].alias("centre"),
            F.max("centrality").alias("top_centrality"),
            F.min("weight").alias("least_weight"),
        )
        groups = materialize(groups.where(F.col("n_members") > 1))
        self._members = materialize(
            members.join(groups, "group").where(candidate_filter)
        )
        self._items = materialize(fetch_items(self._members))
        self._part_weight = partition_weight

    def components(self, merge_fn: MergeFn) -> DataFrame:
        """Return every matched ``node`` with the ``root`` that identifies its connected component."""
        hashed_partitions = F.array_distinct(
            F.array(
                *(hash_partition_id("node", F.col("parts"), seed) for seed in range(2))
            )
        )
        partition_ids = F.when(
            F.col("node") == F.col("centre"), index_sequence(F.col("parts"))
        ).otherwise(hashed_partitions)
        tiles = self._members.withColumn("part", F.explode(partition_ids)).withColumn(
            "tile", F.xxhash64("group", "part")
        )
        roots = components(
            _compute_spanning_edges(
                tiles.withColumn("root", F.col("node")), self._items, merge_fn
            )
        )

        split_members = self._members.where(F.col("parts") > 1)
        if split_members.isEmpty():
            return roots
        roots = materialize(roots)
        labelled_members = split_members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        unresolved_groups = materialize(self._unsettled(labelled_members))
        if unresolved_groups.isEmpty():
            return roots

        # Members outside the main component go in the first partitions. The remaining partitions hold only the main
        # component, so they need not be compared with each other.
        n_outer = F.col("outer_parts")
        n_inner = F.col("inner_parts")
        is_outside_main = F.col("root") != F.col("main")
        partition_id = F.when(
            is_outside_main, hash_partition_id("node", n_outer)
        ).otherwise(n_outer + hash_partition_id("node", n_inner))
        tiles = _replicate_to_tiles(
            labelled_members.join(unresolved_groups, "group"),
            partition_id,
            F.when(is_outside_main, n_outer + n_inner).otherwise(n_outer),
        )
        items = bloom_prefilter(self._items, split_members, ["node"])
        return components(
            _compute_spanning_edges(tiles, items, merge_fn).unionByName(
                roots.toDF("a", "b")
            )
        )

    def links(self, compare_fn: CompareFn) -> DataFrame:
        """Return distinct edges as nodes ``a < b`` and their ``measure``, comparing all partition pairs of a group."""

        def compare_tiles(batch: pa.RecordBatch) -> list:
            tile_edges = []
            for start, end in pairwise(run_bounds(batch["tile"].to_numpy())):
                a, b, scores = compare_fn(batch["item"][start:end])
                tile_edges.append((a + start, b + start, scores))
            a, b, scores = map(np.concatenate, zip(*tile_edges))
            return [batch["node"].take(a), batch["node"].take(b), scores]

        tiles = _replicate_to_tiles(
            self._members, hash_partition_id("node", F.col("parts")), F.col("parts")
        ).select("tile", "node")
        edges = map_groups(
            tiles.join(self._items, "node"),
            "tile",
            compare_tiles,
            "a binary, b binary, measure double",
        )
        return edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "measure"
        ).distinct()

    def _unsettled(self, labelled_members: DataFrame) -> DataFrame:
        """Return groups with multiple components, with the ``main`` component and partition counts for it and the rest.

        The main component's partitions are no larger than the data they are compared with, which improves parallelism
        at little extra cost.
        """
        component_weights = labelled_members.groupBy("group", "parts", "root").agg(
            F.sum("weight").alias("weight")
        )
        groups = component_weights.groupBy("group", "parts").agg(
            F.max(F.struct("weight", "root"))["root"].alias("main"),
            F.max("weight").alias("inside"),
            (F.sum("weight") - F.max("weight")).alias("outside"),
        )
        main_weight = F.col("inside")
        other_weight = F.col("outside")
        n_inner = F.greatest(
            main_weight / self._part_weight,
            F.least(main_weight / other_weight, "parts"),
        )
        partition_counts = {
            "inner_parts": F.ceil(n_inner),
            "outer_parts": F.ceil(other_weight / self._part_weight),
        }
        return (
            groups.where(other_weight > 0)
            .withColumns(partition_counts)
            .select("group", "main", *partition_counts)
        )


def _compute_spanning_edges(
    tiles: DataFrame, items: DataFrame, merge_fn: MergeFn
) -> DataFrame:
    """Return a spanning forest of each tile's connected components, with at most one edge per row."""

    def merge_tiles(batch: pa.RecordBatch) -> list:
        texts = batch["item"]
        roots = batch["root"].to_pylist()
        labels = np.arange(len(batch))
        for start, end in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
            first_index_by_root = {}
            initial_labels = [
                first_index_by_root.setdefault(root, index)
                for index, root in enumerate(roots[start:end])
            ]
            labels[start:end] = start + merge_fn(
                texts[start:end], np.array(initial_labels)
            )
        non_root_indices = np.flatnonzero(labels != np.arange(len(batch)))
        return [
            batch["node"].take(non_root_indices),
            batch["node"].take(labels[non_root_indices]),
        ]

    # Edge selection depends on row order, so materialize the edges before they are shuffled.
    tile_items = tiles.select("tile", "node", "root").join(items, "node")
    return materialize(
        map_groups(tile_items, "tile", merge_tiles, "a binary, b binary")
    )


def _replicate_to_tiles(
    members: DataFrame, partition_id: Column, n_target_partitions: Column
) -> DataFrame:
    """Replicate each member to a ``tile`` pairing its partition with each other target, or with itself if none."""
    partitioned = members.withColumns(
        {
            "own": partition_id.cast("int"),
            "to_meet": index_sequence(n_target_partitions),
        }
    )
    other_partitions = F.array_except("to_meet", F.array("own"))
    paired = partitioned.withColumn(
        "other",
        F.explode(
            F.when(F.size(other_partitions) > 0, other_partitions).otherwise(
                F.array("own")
            )
        ),
    )
    return paired.withColumn(
        "tile", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    )
