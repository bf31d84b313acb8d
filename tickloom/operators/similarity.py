"""Approximate nearest neighbour search by correlation, using locality-sensitive hashing (LSH).

The vectors in each group are sorted by a random-hyperplane hash (Charikar, 2002), which places similar vectors close
together, and then split into equal-sized tiles. Each tile is searched with one matrix product. This is repeated over
enough independent orderings that a pair at the threshold is very likely to share a tile at least once.

The hyperplanes pass through the group centroid and tiles are assigned by rank, so neither a common factor nor a large
number of duplicates can skew the tile sizes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import Series
from tickloom.operators.skew import apply_per_series
from tickloom.operators.walks import register_pickle_by_value
from tickloom.sources.workspace import materialize

TILE_ROWS = 128

_MISS_PROBABILITY = 0.01
_NUM_HYPERPLANES = 60
_MATCH_SCHEMA = "group bigint, id string, partner string, correlation double"


def find_most_correlated(
    vectors: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return at most one same-group match ``(group, id, partner, correlation)`` per ``(group, id, vector)`` row.

    ``group`` must be an integer and no vector may be constant. Reported correlations are exact and at least
    ``threshold``. The search is approximate: nearly all rows with a qualifying partner get a best or near-best match.
    """

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        points = np.stack(tile["vector"].to_list())
        scores = points @ points.T
        np.fill_diagonal(scores, -np.inf)
        partners = tile["id"].to_numpy()[scores.argmax(axis=1)]
        correlations = np.minimum(scores.max(axis=1), 1.0)
        return tile[["group", "id"]].assign(partner=partners, correlation=correlations)[
            correlations >= threshold
        ]

    matches = (
        assign_tiles(vectors, threshold, tile_rows)
        .groupBy("group", "order", "tile")
        .applyInPandas(search_tile, _MATCH_SCHEMA)
    )
    best_matches = matches.groupBy("group", "id").agg(
        F.max(F.struct("correlation", "partner")).alias("best")
    )
    return best_matches.select("group", "id", "best.partner", "best.correlation")


def assign_tiles(
    vectors: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Assign each standardised vector to one ``tile`` of at most ``tile_rows`` rows per LSH ordering (``order``)."""
    register_pickle_by_value()
    unit_vectors = materialize(vectors.mapInPandas(_standardise, vectors.schema))
    by_dimension = unit_vectors.select("group", F.posexplode("vector")).groupBy(
        "group", "pos"
    )
    means = by_dimension.agg(F.avg("col").alias("mean"), F.count("*").alias("size"))
    centroids = means.groupBy("group", "size").agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias("centre")
    )

    # In a tight group, the angle between two vectors is about twice as large at the centroid as at the origin.
    collision_prob = max(1 - 2 * math.acos(threshold) / math.pi, 0.5)
    num_tiles = F.ceil(F.col("size") / tile_rows)
    num_orderings = F.ceil(
        math.log(_MISS_PROBABILITY)
        / F.log(1 - F.pow(collision_prob, F.log2(num_tiles)))
    )
    ordering_ids = F.explode(
        F.sequence(F.lit(1), F.coalesce(num_orderings, F.lit(1)).cast("int"))
    )
    replicated = unit_vectors.join(materialize(centroids), "group").withColumn(
        "order", ordering_ids
    )
    hashed = replicated.mapInPandas(
        _add_lsh_codes,
        replicated.drop("centre").withColumn("code", F.lit(0).cast("long")).schema,
    )
    ranked = apply_per_series(
        materialize(hashed), ["group", "order"], ["code", "id"], Series.numbered
    )
    tile = F.floor((F.col("place") - 1) * num_tiles / F.col("size")).alias("tile")
    return ranked.select("group", "order", tile, "id", "vector")


def _standardise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre each vector and scale it to unit norm, so that dot products equal Pearson correlations."""
    for batch in batches:
        matrix = np.stack(batch["vector"].to_list())
        centred = matrix - matrix.mean(axis=1, keepdims=True)
        yield batch.assign(
            vector=list(centred / np.linalg.norm(centred, axis=1, keepdims=True))
        )


def _add_lsh_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add an LSH ``code`` with one bit per random hyperplane, seeded by the row's ``order``."""
    for batch in batches:
        for ordering_id, pdf in batch.groupby("order"):
            points = np.stack(pdf["vector"].to_list()) - np.stack(
                pdf["centre"].to_list()
            )
            bits = (
                points
                @ np.random.default_rng(ordering_id).normal(
                    size=(points.shape[1], _NUM_HYPERPLANES)
                )
                > 0
            )
            yield pdf.drop(columns="centre").assign(
                code=bits @ (1 << np.arange(_NUM_HYPERPLANES))
            )
