"""Block Krylov solver for the leading eigenvector of ``A = X X'``, where ``X`` is a sparse matrix of any size.

``A`` is never formed, and all vectors stay distributed. Each pass multiplies a block of trial vectors by ``A`` using
two joins. Only the small Gram matrix is collected to the driver, to derive the current estimate and the next trials.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.walks import register_pickle_by_value
from tickloom.sources.workspace import materialize

_TRIAL_VECTORS_PER_PASS = 16
_MAX_RETAINED_VECTORS = 48
_MAX_PASSES = 200

# Directions with an eigenvalue below this fraction of the largest are treated as rounding noise.
_RANK_CUTOFF = 1e-10


class Eigenpair(NamedTuple):
    """An eigenvector as rows of ``(row, loading)``, and its eigenvalue."""

    vector: DataFrame
    value: float


def compute_leading_eigenpair(entries: DataFrame, tolerance: float = 5e-4) -> Eigenpair:
    """Compute the leading eigenpair of ``X X'`` from the non-zero entries ``(row, column, value)`` of ``X``.

    The residual norm is at most ``tolerance`` times the eigenvalue. The eigenvector has unit norm, and its sign is
    chosen so that the sum of the loadings is non-negative.
    """
    register_pickle_by_value()
    entries = materialize(entries)
    if entries.isEmpty():
        return Eigenpair(entries.select("row", F.col("value").alias("loading")), 0.0)

    # A row's ``state`` holds its component of each basis vector ``v``, followed by its component of each ``A v``.
    initial_trials = [
        F.lit(1.0),
        *(
            F.xxhash64("row", F.lit(seed)) / 2.0**63
            for seed in range(1, _TRIAL_VECTORS_PER_PASS)
        ),
    ]
    empty_array = F.array().cast("array<double>")
    subspace = (
        entries.select("row")
        .distinct()
        .withColumns(
            {
                "basis": empty_array,
                "images": empty_array,
                "trials": F.array(*initial_trials),
            }
        )
    )
    for _ in range(_MAX_PASSES):
        multiplied = subspace.join(
            _multiply_by_xxt(entries, subspace.select("row", "trials")), "row"
        )
        states = materialize(
            multiplied.select(
                "row", F.concat("basis", "trials", "images", "products").alias("state")
            )
        )
        gram = _compute_gram_matrix(states)
        ritz_values, coeffs = _compute_ritz_pairs(gram)
        basis = np.vstack([coeffs, 0 * coeffs])
        images = np.vstack([0 * coeffs, coeffs])
        residuals = images - basis * ritz_values
        if (
            residuals[:, 0] @ gram @ residuals[:, 0]
            <= (tolerance * ritz_values[0]) ** 2
        ):
            vector = materialize(
                states.select("row", _project_state(basis[:, :1])[0].alias("loading"))
            )
            sign = float(np.copysign(1, vector.select(F.sum("loading")).first()[0]))
            return Eigenpair(
                vector.withColumn("loading", F.col("loading") * sign),
                float(ritz_values[0]),
            )

        trials = residuals @ np.eye(len(ritz_values), _TRIAL_VECTORS_PER_PASS)
        subspace = states.withColumns(
            {
                "basis": _project_state(basis),
                "images": _project_state(images),
                "trials": _project_state(trials),
            }
        )
    raise ArithmeticError(f"The eigenvector did not converge in {_MAX_PASSES} passes")


def _multiply_by_xxt(entries: DataFrame, trials: DataFrame) -> DataFrame:
    """Multiply the trial vectors by ``X'`` and then by ``X``, returning ``(row, products)``."""
    sums = F.array(
        *(
            F.sum(F.col("value") * F.col("trials")[index])
            for index in range(_TRIAL_VECTORS_PER_PASS)
        )
    )
    by_column = entries.join(trials, "row").groupBy("column").agg(sums.alias("trials"))
    return entries.join(by_column, "column").groupBy("row").agg(sums.alias("products"))


def _as_matrix(states: pa.Array) -> np.ndarray:
    return states.flatten().to_numpy().reshape(len(states), -1)


def _project_state(weights: np.ndarray) -> Column:
    """Multiply each row's ``state`` by the small ``weights`` matrix."""

    def multiply(states: pa.Array) -> pa.Array:
        product = _as_matrix(states) @ weights
        return pa.ListArray.from_arrays(
            np.arange(0, product.size + 1, weights.shape[1]), product.ravel()
        )

    return F.arrow_udf(multiply, "array<double>")("state")


def _compute_gram_matrix(states: DataFrame) -> np.ndarray:
    """Compute the pairwise dot products of all vectors stored in ``state``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.ravel(
            sum((matrix := _as_matrix(batch["state"])).T @ matrix for batch in batches)
        ).astype(float)
        yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    sums = (
        states.select("state")
        .mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    cells = sums.toArrow().sort_by("cell")[1].to_numpy()
    return cells.reshape(round(len(cells) ** 0.5), -1)


def _compute_ritz_pairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest Ritz values of ``A`` and the basis coefficients of their unit Ritz vectors."""
    basis_size = len(gram) // 2
    overlaps = gram[:basis_size, :basis_size]
    projected = gram[:basis_size, basis_size:]
    scales = 1 / np.sqrt(np.where(overlaps.diagonal() > 0, overlaps.diagonal(), np.inf))
    eigenvalues, eigenvectors = np.linalg.eigh(overlaps * np.outer(scales, scales))
    above_cutoff = eigenvalues > _RANK_CUTOFF * eigenvalues[-1]
    orthonormal = (
        scales[:, None]
        * eigenvectors[:, above_cutoff]
        / np.sqrt(eigenvalues[above_cutoff])
    )
    ritz_values, rotation = np.linalg.eigh(orthonormal.T @ projected @ orthonormal)
    top_indices = np.argsort(-ritz_values)[:_MAX_RETAINED_VECTORS]
    return ritz_values[top_indices], orthonormal @ rotation[:, top_indices]
