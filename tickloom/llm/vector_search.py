"""Exact top-k search by inner product, with one KD-tree per shard of the vectors.

Vectors are hash-partitioned by id into shards, and queries into blocks, so task memory is bounded even if most vectors
are identical. Shards are searched in rounds of increasing size. Each round uses every query's current kth score as a
threshold, which prunes the trees and limits the output to a few times ``k`` rows per query, regardless of shard count.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickloom.llm.expressions import hash_partition_id
from tickloom.llm.kd_tree import Best, KdTree, lowest
from tickloom.operators.walks import register_pickle_by_value
from tickloom.sources.workspace import materialize

_WAVE_GROWTH = 8


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    leaf_rows: int = 512,
) -> DataFrame:
    """Return the top ``k`` vectors per query, or all if there are fewer, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact 64-bit integers if both
    embeddings are integral, and doubles otherwise. Ties go to the smaller id, and self-matches by id are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Empty input returns no rows.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ValueError(
            "k and the sizes of shards, blocks and leaves must be positive"
        )
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    element_type = "long" if is_integral else "double"
    vectors, queries = (
        materialize(_select_valid_vectors(df, element_type))
        for df in (vectors, queries)
    )
    n_vectors, n_dims = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    n_shards = max(math.ceil(n_vectors / shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)

    register_pickle_by_value()
    array_fields = ", ".join(
        f"{name} array<{element_type}>" for name in ("points", "low", "high")
    )
    trees = materialize(
        _partition_vectors(vectors, n_dims, n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            _make_tree_builder(leaf_rows),
            f"shard int, ids array<long>, {array_fields}, leaf_starts array<long>",
        )
    )
    queries = _partition_vectors(queries, n_dims, n_blocks, "block").withColumnRenamed(
        "vec_id", "query_id"
    )

    hit_schema = f"query_id long, vec_id long, score {element_type}"
    top_k = vectors.sparkSession.createDataFrame([], f"{hit_schema}, rank int").limit(0)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    next_shard = 0
    while next_shard < n_shards:
        shards = range(next_shard, min(max(next_shard * _WAVE_GROWTH, 1), n_shards))
        thresholds = top_k.where(F.col("rank") == k).select(
            "query_id", "vec_id", "score"
        )
        round_queries = queries.join(thresholds, "query_id", "left").withColumn(
            "shard", _explode_range(shards)
        )
        round_trees = trees.where(
            F.col("shard").between(shards[0], shards[-1])
        ).withColumn("block", _explode_range(range(n_blocks)))
        cogrouped = round_trees.groupBy("shard", "block").cogroup(
            round_queries.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(_make_search_fn(k), hit_schema).unionByName(
            top_k.drop("rank")
        )
        top_k = materialize(hits.withColumn("rank", rank).where(F.col("rank") <= k))
        next_shard = shards.stop
    return top_k.select("query_id", "rank", "vec_id", "score")


def quantise(embedding: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is not finite."""
    return F.transform(
        embedding, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def _is_finite(value: Column) -> Column:
    return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))


def _select_valid_vectors(rows: DataFrame, element_type: str) -> DataFrame:
    valid_rows = rows.where(
        F.col("vec_id").isNotNull() & F.forall("embedding", _is_finite)
    )
    vector = F.min(F.col("embedding").cast(f"array<{element_type}>"))
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        vector.alias("vector")
    )


def _partition_vectors(
    rows: DataFrame, n_dims: int, n_partitions: int, name: str
) -> DataFrame:
    """Zero-pad or truncate vectors to ``n_dims`` components and add a hash partition id as column ``name``."""
    padded = F.slice(
        F.concat("vector", F.array_repeat(F.lit(0), n_dims - F.size("vector"))),
        1,
        n_dims,
    )
    return rows.select(
        "vec_id",
        padded.alias("vector"),
        hash_partition_id("vec_id", n_partitions).alias(name),
    )


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _values(rows: pa.Table, name: str) -> np.ndarray:
    return rows[name].combine_chunks().flatten().to_numpy()


def _make_tree_builder(leaf_rows: int):
    def build_tree(shard: pa.Table) -> pa.Table:
        tree = KdTree.build(
            shard["vec_id"].to_numpy(),
            _values(shard, "vector").reshape(len(shard), -1),
            leaf_rows,
        )
        return pa.table(
            {"shard": shard["shard"][:1]}
            | {name: [array.ravel()] for name, array in tree._asdict().items()}
        )

    return build_tree


def _make_search_fn(k: int):
    def search_shard(tree_table: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(tree_table) or not len(query_block):
            return query_block.select(["query_id", "vec_id", "score"]).slice(0, 0)
        query_ids = query_block["query_id"].to_numpy()
        queries = _values(query_block, "vector").reshape(len(query_block), -1)
        ids, *matrices, leaf_starts = map(partial(_values, tree_table), KdTree._fields)
        tree = KdTree(
            ids,
            *(matrix.reshape(-1, queries.shape[1]) for matrix in matrices),
            leaf_starts,
        )

        kth_scores = (
            query_block["score"].fill_null(lowest(queries.dtype).item()).to_numpy()
        )
        top_k = Best(kth_scores, query_block["vec_id"].fill_null(0).to_numpy(), k)
        tree.search(query_ids, queries, top_k)
        query_indices = np.nonzero(top_k.found)[0]
        return pa.table(
            {
                "query_id": query_ids[query_indices],
                "vec_id": top_k.ids[top_k.found],
                "score": top_k.scores[top_k.found],
            }
        )

    return search_shard
