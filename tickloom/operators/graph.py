"""Connected components and minimum spanning forests by iterative graph contraction.

Each iteration removes a constant fraction of the nodes regardless of graph diameter, so the number of iterations is
logarithmic. Each one is materialized to shared storage, which truncates lineage and limits recomputation after an
executor failure to one iteration.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.walks import register_pickle_by_value
from tickloom.sources.workspace import materialize

_BATCHES_PER_BLOCK = 32


def components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the non-null edges ``(a, b)`` with the ``root`` node of its connected component.

    Each iteration contracts every block of edges locally, choosing the lowest-hash node of a component as its root.
    The next iteration's edges link the roots that a node was assigned in different blocks. As a result, even a
    high-degree node is shuffled only once per block.
    """
    levels, remaining = [], edges.select("a", "b")
    while not levels or not remaining.isEmpty():
        levels.append(materialize(_contract_blocks(remaining, seed=len(levels))))
        remaining = (
            levels[-1]
            .where(F.col("local_root") != F.col("root"))
            .select("local_root", "root")
            .toDF("a", "b")
        )

    labels, *earlier_levels = (
        level.where("is_first").select("node", "root") for level in reversed(levels)
    )
    for level in earlier_levels:
        merged = level.join(labels.toDF("root", "final"), "root", "left")
        labels = merged.select("node", F.coalesce("final", "root").alias("root"))
    return labels


def build_minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the minimum spanning forest of the edges ``(cost, a, b)``, breaking cost ties by ``a`` and then ``b``.

    Uses Boruvka's algorithm: every node selects its cheapest edge, and the selected edges are contracted.
    """
    remaining = materialize(
        edges.select("a", "b", F.struct("cost", "a", "b")).toDF("u", "v", "edge")
    )
    forest = remaining.select("edge").limit(0)
    while not remaining.isEmpty():
        adjacency = remaining.toDF("a", "b", "edge").unionByName(
            remaining.toDF("b", "a", "edge")
        )
        cheapest = materialize(
            adjacency.groupBy("a")
            .agg(F.min(F.struct("edge", "b")).alias("pick"))
            .select("a", "pick.*")
        )
        forest = forest.unionByName(cheapest.select("edge"))
        roots = components(cheapest)

        # Drop edges within a component and keep only the cheapest edge between each pair of components.
        remaining = materialize(
            remaining.join(roots.toDF("u", "x"), "u")
            .join(roots.toDF("v", "y"), "v")
            .where(F.col("x") != F.col("y"))
            .groupBy(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v"))
            .agg(F.min("edge").alias("edge"))
        )
    return forest.select("edge.*").distinct()


def label_local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` with their lowest reachable node ID, given an in-memory block of edges."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def _contract_blocks(edges: DataFrame, seed: int) -> DataFrame:
    """Return one row per node and block, with its ``local_root`` and the node's lowest-hash local root as ``root``."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batched(batches, _BATCHES_PER_BLOCK):
            a, b, *hashes = pa.concat_batches(block).columns
            endpoints = pa.concat_arrays([a, b]).dictionary_encode()
            node_indices = endpoints.indices.to_numpy()
            node_hashes = np.empty(len(endpoints.dictionary), np.int64)
            node_hashes[node_indices] = np.concatenate(hashes)
            hash_order = np.argsort(node_hashes)
            nodes = endpoints.dictionary.take(hash_order)
            roots = label_local_components(
                len(nodes), *np.split(np.argsort(hash_order)[node_indices], 2)
            )
            yield pa.record_batch([nodes, nodes.take(roots)], ["node", "local_root"])

    register_pickle_by_value()
    # Sort within partitions so that a retried task produces the same blocks.
    hashed = edges.sortWithinPartitions("a", "b").select(
        "a", "b", *(F.xxhash64(name, F.lit(seed)) for name in "ab")
    )
    local_roots = hashed.mapInArrow(
        contract_partition, edges.toDF("node", "local_root").schema
    )
    node_window = Window.partitionBy("node").orderBy(
        F.xxhash64("local_root", F.lit(seed)), "local_root"
    )
    root = F.first("local_root").over(
        node_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return local_roots.withColumns(
        {"root": root, "is_first": F.row_number().over(node_window) == 1}
    )
