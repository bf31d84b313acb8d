"""K-means (Lloyd's algorithm) initialized from existing cluster assignments, which MLlib does not support.

The within-cluster cost never increases, so the result is at least as good as the initial assignment, and it is
deterministic. Each iteration is a single aggregation that returns one row per cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.functions.numbers import sum_columns

# Floating-point tolerance for comparing squared distances.
_NOISE = 1e-20


def refine_clusters(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    num_clusters: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Refine ``label_col`` until the fraction of rows closer to another centroid is at most ``tolerance``.

    Labels range from 0 to ``num_clusters - 1``. No cluster is left empty, unless there are fewer distinct points than
    clusters.
    """
    assignment = F.col(label_col)
    clusters = _summarize_clusters(df, features, assignment)
    while clusters:
        centroids = {cluster.label: cluster.centre for cluster in clusters}
        nearest, clusters = _reassign(df, features, assignment, centroids)
        outlier = max(cluster.outlier for cluster in clusters)
        unused_labels = set(range(num_clusters)) - set(centroids)
        if unused_labels and outlier.distance > _NOISE:
            # Reseed an empty cluster with the point furthest from its centroid, including any duplicates of it.
            assignment = F.when(
                F.array(*features) == F.lit(outlier.point), min(unused_labels)
            ).otherwise(assignment)
            clusters = _summarize_clusters(df, features, assignment)
        elif sum(cluster.misplaced for cluster in clusters) <= tolerance * sum(
            cluster.size for cluster in clusters
        ):
            break
        else:
            assignment = nearest
    return df.withColumn(label_col, assignment)


def _reassign(
    df: DataFrame,
    features: Sequence[str],
    assignment: Column,
    centroids: Mapping[int, Sequence[float]],
) -> tuple[Column, list[Row]]:
    """Return the label of each row's nearest centroid and summaries of the resulting clusters.

    Each summary includes its ``misplaced`` row count and furthest ``outlier``, both relative to ``assignment``.
    """
    labels = F.lit(sorted(centroids))
    distances = _squared_distances(features, centroids)
    nearest = F.get(
        labels, F.array_position(distances, F.array_min(distances)).cast("int") - 1
    )
    current_distance = F.get(
        distances, F.array_position(labels, assignment).cast("int") - 1
    )
    misplaced = F.count_if(F.array_min(distances) < current_distance - _NOISE)
    outlier = F.max(
        F.struct(current_distance.alias("distance"), F.array(*features).alias("point"))
    )
    return nearest, _summarize_clusters(
        df, features, nearest, misplaced.alias("misplaced"), outlier.alias("outlier")
    )


def _squared_distances(
    features: Sequence[str], centroids: Mapping[int, Sequence[float]]
) -> Column:
    """Return an array of squared distances from the row to each centroid, ordered by label."""
    points = F.lit([centroids[label] for label in sorted(centroids)])
    return F.transform(
        points,
        lambda point: sum_columns(
            (F.col(name) - point[i]) ** 2 for i, name in enumerate(features)
        ),
    )


def _summarize_clusters(
    df: DataFrame, features: Sequence[str], label: Column, *extra_aggs: Column
) -> list[Row]:
    """Collect one row per ``label`` with its ``centre``, its ``size`` and any ``extra_aggs``."""
    centroid = F.array(*map(F.avg, features)).alias("centre")
    return (
        df.groupBy(label.alias("label"))
        .agg(centroid, F.count("*").alias("size"), *extra_aggs)
        .collect()
    )
