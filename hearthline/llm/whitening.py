"""Embedding whitening with shifted CholeskyQR.

Eigendecomposition of the covariance matrix squares the condition number of the data, which loses
the low-variance directions that whitening amplifies. This module computes a QR factorisation of the
centred rows instead, following Fukaya et al., "Shifted Cholesky QR for Computing the QR
Factorization of Ill-Conditioned Matrices" (2020). Each pass aggregates a Gram matrix across the
cluster and takes its Cholesky factor. The next pass solves the rows against all previous factors,
which brings the matrix closer to orthogonal. The product of the factors is R, whose right singular
vectors are the principal components.

Q is never materialized and no rows are shuffled: tasks emit only dimensions x dimensions sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    posexplode,
    size,
    when,
)

from hearthline.llm.batches import sizes_to_offsets, broadcast_model, sum_over_rows
from hearthline.llm.vectors import has_integer_elements, is_finite, to_padded_matrix

MAX_DIMENSIONS = 4_096

# One shifted and two unshifted passes suffice for any matrix of full numerical rank. For a
# rank-deficient matrix every pass is shifted, and four leave the null space far below round-off.
_MAX_PASSES = 4
_EPSILON = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """A whitening model holding the principal components of ``n_rows`` vectors.

    ``components`` has one unit vector per row, in descending order of ``variances`` (with divisor
    ``n_rows``), and the largest-magnitude entry of each is positive. Zero-variance directions are
    dropped. ``sums`` holds the per-dimension totals, which are exact for integer vectors.
    """

    n_rows: int
    sums: tuple[int | float, ...]
    components: np.ndarray
    variances: np.ndarray
    n_passes: int = 0

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(Fraction(total) / self.n_rows) for total in self.sums])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.variances.sum()

    def takes(self, vector: Column) -> Column:
        """Return whether a vector is finite and has the fitted length."""
        return is_finite(vector) & (size(vector) == (len(self.sums) or -1))


def fit_whitening(df: DataFrame, column: str = "embedding") -> Whitening:
    """Compute the principal components of a vector column in three to five scans.

    A vector is skipped if it is null or empty, contains a null, NaN or infinite element, or does
    not have the most common length (the longer on a tie). Duplicate rows each count, and other
    columns are ignored. If there are no vectors, or all are identical, there are no components.
    Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    n_rows, sums = _count_and_sum_vectors(df, column)
    base_model = Whitening(n_rows, sums, np.empty((0, len(sums))), np.empty(0))
    if len(sums) > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors of more than {MAX_DIMENSIONS:,} dimensions cannot be whitened"
        )
    if n_rows < 2:
        return base_model
    valid_df = _materialize_vector_column(df, column).filter(
        base_model.takes(col("vector"))
    )
    factors, converged = [], False
    while not converged and len(factors) < _MAX_PASSES:
        gram = _compute_gram_matrix(valid_df, base_model.mean, factors)
        if not gram.any():
            return base_model
        converged = bool(factors) and np.linalg.norm(gram - np.eye(len(gram))) < 0.5
        factors.append(_cholesky(gram, n_rows, always_shift=not factors))

    r_factor = reduce(np.matmul, reversed(factors))
    _, singular_values, components = np.linalg.svd(r_factor)
    std_devs = singular_values / np.sqrt(n_rows)
    above_noise = std_devs > _EPSILON * (
        len(sums) * std_devs[0] + np.linalg.norm(base_model.mean)
    )
    components *= np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1)[:, None], axis=1
        )
    )
    return Whitening(
        n_rows, sums, components[above_noise], std_devs[above_noise] ** 2, len(factors)
    )


def whiten(
    df: DataFrame,
    model: Whitening,
    n_components: int | None = None,
    column: str = "embedding",
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto the top components at unit variance.

    All rows are kept. The result is null for vectors that ``fit_whitening`` would have skipped,
    and has fewer than ``n_components`` entries if the model has fewer components.
    """
    projection = (model.components.T / np.sqrt(model.variances))[:, :n_components]
    get_params = broadcast_model(df.sparkSession, (model.mean, projection))

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        mean, matrix = get_params()
        non_null = batch.drop_null()
        values = (
            ((to_padded_matrix(non_null) - mean) @ matrix).ravel()
            if len(non_null)
            else np.empty(0)
        )
        offsets = sizes_to_offsets(
            np.asarray(batch.is_valid()) * matrix.shape[1]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values, mask=batch.is_null())

    return df.withColumn(
        "whitened", project(when(model.takes(col(column)), col(column)))
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the largest absolute entry of covariance minus identity, or 0 with no vectors."""
    n_rows, sums = _count_and_sum_vectors(df, column)
    if n_rows == 0:
        return 0.0
    base_model = Whitening(n_rows, sums, np.empty((0, len(sums))), np.empty(0))
    valid_df = _materialize_vector_column(df, column).filter(
        base_model.takes(col("vector"))
    )
    return float(
        np.abs(
            _compute_gram_matrix(valid_df, base_model.mean) / n_rows - np.eye(len(sums))
        ).max()
    )


def _materialize_vector_column(df: DataFrame, column: str) -> DataFrame:
    """Select the column as ``vector`` through a generator, so filters do not re-evaluate it."""
    return df.select(explode(array(column)).alias("vector"))


def _count_and_sum_vectors(
    df: DataFrame, column: str
) -> tuple[int, tuple[int | float, ...]]:
    """Return the count and per-dimension sums of finite vectors with the most common length."""
    is_integral = has_integer_elements(df, column)
    value = col("col").cast("decimal(20, 0)" if is_integral else "double")
    stats = (
        _materialize_vector_column(df, column)
        .filter(is_finite(col("vector")))
        .select(size("vector").alias("length"), posexplode("vector"))
        .groupBy("length", "pos")
        .agg(count("*").alias("n_rows"), F.sum(value).alias("total"))
        .groupBy("n_rows", "length")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total AS sums"))
        .orderBy(desc("n_rows"), desc("length"))
        .first()
    )
    if stats is None:
        return 0, ()
    return stats.n_rows, tuple(map(int if is_integral else float, stats.sums))


def _compute_gram_matrix(
    df: DataFrame, mean: np.ndarray, factors: Sequence[np.ndarray] = ()
) -> np.ndarray:
    """Compute Q'Q, where Q is the centred rows right-multiplied by each inverse factor in turn."""
    get_params = broadcast_model(df.sparkSession, (mean, list(factors)))

    def accumulate_gram(gram: np.ndarray, batch: pa.RecordBatch) -> None:
        mean_vector, cholesky_factors = get_params()
        q_transposed = np.ascontiguousarray(
            (to_padded_matrix(batch["vector"]) - mean_vector).T
        )
        for factor in cholesky_factors:
            _solve_triangular_in_place(factor, q_transposed)
        gram += q_transposed @ q_transposed.T

    return sum_over_rows(df, accumulate_gram, (len(mean), len(mean)))


def _solve_triangular_in_place(upper: np.ndarray, rhs: np.ndarray) -> None:
    """Solve ``upper.T @ X = rhs`` in place, in recursive blocks so most work is matrix products."""
    if len(upper) == 1:
        rhs /= upper[0, 0]
        return
    half = len(upper) // 2
    _solve_triangular_in_place(upper[:half, :half], rhs[:half])
    rhs[half:] -= upper[:half, half:].T @ rhs[:half]
    _solve_triangular_in_place(upper[half:, half:], rhs[half:])


def _cholesky(gram: np.ndarray, n_rows: int, always_shift: bool) -> np.ndarray:
    """Return the upper Cholesky factor, shifting the diagonal if round-off could cause breakdown.

    The shift follows Fukaya et al., with the row count replaced by its square root: the error of
    blockwise summation stays far below the worst case for a single running sum.
    """
    n_dims = len(gram)
    eigenvalues = np.linalg.eigvalsh(gram)
    noise_floor = (
        11 * n_dims * (np.sqrt(n_rows) + n_dims + 1) * _EPSILON * eigenvalues[-1]
    )
    shift = (
        noise_floor - min(eigenvalues[0], 0)
        if always_shift or eigenvalues[0] < noise_floor
        else 0
    )
    return np.linalg.cholesky(gram + shift * np.eye(n_dims), upper=True)
