"""PCA whitening of embeddings using a shifted CholeskyQR factorisation of the centred data matrix.

Computing the covariance matrix squares the condition number, which loses the low-variance directions that whitening
amplifies most. Instead, the centred matrix X is factored as QR. Each pass applies the existing factors to the rows
with triangular solves, computes the Gram matrix of the result, and appends that matrix's Cholesky factor.
A small diagonal shift prevents the factorisation from breaking down while the data is far from orthogonal.
The product of the factors is R, which has the same singular values and right singular vectors as X.

See Fukaya et al., "Shifted Cholesky QR for computing the QR factorization of ill-conditioned matrices" (2020).
Q is never materialized, and each pass shuffles one square matrix per task, regardless of the row count.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    size,
    when,
)

from playtally.sources.schema import DOUBLE, LONG, Table
from playtally.sources.tables import create_small_df

_AXES = Table(
    "axes",
    {
        "number": LONG,
        "n": LONG,
        "vector": "array<double>",
        "deviation": DOUBLE,
        "explained": DOUBLE,
    },
)
_EPSILON = float(np.finfo(float).eps)
# Each shifted pass gains at least four digits, so directions still unresolved after this many are rounding noise.
_MAX_PASSES = 5
# Below this Gram matrix condition number, an unshifted pass is accurate and ends the iteration.
_MAX_CONDITION_NUMBER = 1.5


@dataclass(frozen=True, eq=False)
class Whitening:
    """A PCA whitening transform fitted on `count` vectors with the given `mean`.

    Attributes:
        components: Unit eigenvectors of the covariance matrix, one per row, each with its largest entry positive.
        deviations: Square roots of the eigenvalues, in descending order. The covariance is normalised by `count`.
        explained: Explained variance ratio of each component (its eigenvalue divided by the covariance's trace).
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    @classmethod
    def from_table(cls, axes_df: DataFrame) -> "Whitening":
        """Load a transform serialised by `as_table`, so that new vectors are projected into the same space."""
        _, counts, vectors, deviations, explained = zip(
            *sorted(axes_df.select(*_AXES.columns).collect())
        )
        matrix = np.array(vectors, float)
        return cls(
            counts[0],
            matrix[0],
            matrix[1:],
            np.array(deviations[1:]),
            np.array(explained[1:]),
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise to a DataFrame with the mean as `vector` number 0, followed by one row per component."""
        axes = [
            (self.mean, 0.0, 0.0),
            *zip(self.components, self.deviations, self.explained),
        ]
        return create_small_df(
            spark,
            _AXES,
            [(index, self.count, *axis) for index, axis in enumerate(axes)],
        )

    def leading(self, n_components: int) -> "Whitening":
        """Return a copy truncated to at most `n_components` components."""
        truncated = {
            name: getattr(self, name)[:n_components]
            for name in ("components", "deviations", "explained")
        }
        return replace(self, **truncated)

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a `whitened` column: the centred vector projected onto the components and scaled to unit variance.

        Vectors that fail `is_valid_vector` yield null. No rows are dropped or shuffled, and an existing `whitened`
        column is replaced.
        """
        dimensions = len(self.mean)
        n_components = len(self.components)
        whiten = self._whiten

        @arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            null_mask = vectors.is_null()
            end_offsets = n_components * np.cumsum(
                ~null_mask.to_numpy(zero_copy_only=False)
            )
            values = whiten(_to_matrix(vectors, dimensions)).ravel()
            return pa.ListArray.from_arrays(
                pa.array(np.append(0, end_offsets), pa.int32()), values, mask=null_mask
            )

        return df.withColumn(
            "whitened",
            whitened(
                when(is_valid_vector(column, dimensions), _as_double_array(column))
            ),
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened valid vectors' covariance and the identity."""
        vectors_df = _select_valid_vectors(df, column, len(self.mean))
        n_components = len(self.components)

        def sum_and_count(matrix: np.ndarray) -> np.ndarray:
            return np.append(self._whiten(matrix).sum(axis=0), len(matrix))

        *sums, count = _sum_over_blocks(vectors_df, len(self.mean), sum_and_count)
        whitened_mean = np.array(sums) / max(count, 1)
        gram = _sum_over_blocks(
            vectors_df,
            len(self.mean),
            lambda matrix: _gram_matrix(self._whiten(matrix), whitened_mean, ()),
        )
        return float(np.abs(gram / max(count, 1) - np.eye(n_components)).max(initial=0))

    def _whiten(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.mean) @ self.components.T / self.deviations


def is_valid_vector(column: str, dimensions: int | None = None) -> Column:
    """Check that a vector is non-empty, has only finite elements and has length `dimensions`, if given."""
    vector = _as_double_array(column)
    # NaN sorts above infinity, and array_contains returns null when there is no match and any element is null.
    is_finite = (
        (array_min(vector) > -inf)
        & (array_max(vector) < inf)
        & ~array_contains(vector, inf)
    )
    return (
        is_finite if dimensions is None else is_finite & (size(vector) == dimensions)
    ).eqNullSafe(True)


def fit_whitening(df: DataFrame, column: str = "embedding") -> Whitening:
    """Fit a whitening transform to the vectors in `column`, using four to seven scans of the data.

    Vectors that are null, empty or contain a null, NaN or infinite element are excluded, as are those whose length
    differs from the most common one (ties go to the longest). Rows are not deduplicated, and other columns are
    ignored. Directions whose variance is within rounding error are dropped, so an empty DataFrame or a single
    vector yields no components. Repeated eigenvalues get an arbitrary basis of their eigenspace.
    """
    length_counts = (
        df.filter(is_valid_vector(column)).groupBy(size(column).alias("length")).count()
    )
    dimensions, count = length_counts.orderBy(
        desc("count"), desc("length")
    ).first() or (0, 0)
    if not count:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0))
    vectors_df = _select_valid_vectors(df, column, dimensions)
    mean, mean_abs = (
        _sum_over_blocks(
            vectors_df,
            dimensions,
            lambda block: np.stack((block, abs(block))).sum(axis=1),
        )
        / count
    )

    r_factor = _triangular_factor(vectors_df, count, mean, scale=mean_abs.max() or 1.0)
    _, singular_values, components = np.linalg.svd(r_factor)
    deviations = singular_values / sqrt(count)
    has_variance = deviations > 8 * dimensions * _EPSILON * max(
        deviations[0], mean_abs.max() or 1.0
    )
    components *= np.sign(
        np.take_along_axis(
            components, abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    rel_variances = (deviations / deviations[0]) ** 2
    return Whitening(
        count,
        mean,
        components[has_variance],
        deviations[has_variance],
        (rel_variances / rel_variances.sum())[has_variance],
    )


def _triangular_factor(
    vectors_df: DataFrame, count: int, mean: np.ndarray, scale: float
) -> np.ndarray:
    """Compute the R factor of the centred vectors. The first factor only rescales, to avoid overflow or underflow."""
    factors = [scale * np.eye(len(mean))]
    for _ in range(_MAX_PASSES):
        gram = _sum_over_blocks(
            vectors_df,
            len(mean),
            partial(_gram_matrix, mean=mean, factors=tuple(factors)),
        )
        min_eigenvalue, max_eigenvalue = np.linalg.eigvalsh(gram)[[0, -1]]
        converged = max_eigenvalue < _MAX_CONDITION_NUMBER * min_eigenvalue
        # The rounding error of a sum grows with the square root of the number of terms.
        shift = (
            11
            * len(mean)
            * (sqrt(count) + len(mean) + 1)
            * _EPSILON
            * max(max_eigenvalue, _EPSILON**2)
        )
        factors.append(
            np.linalg.cholesky(gram + (0 if converged else shift) * np.eye(len(mean))).T
        )
        if converged:
            break
    return reduce(np.matmul, reversed(factors))


def _gram_matrix(
    matrix: np.ndarray, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the centred rows after right-dividing them by each upper triangular factor."""
    columns = np.ascontiguousarray((matrix - mean).T)
    for factor in factors:
        for i, column in enumerate(columns):
            column -= factor[:i, i] @ columns[:i]
            column /= factor[i, i]
    return columns @ columns.T


def _sum_over_blocks(
    vectors_df: DataFrame, dimensions: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum an array-valued function over all row blocks. Spark aggregates the per-partition sums element-wise."""
    zero_value = block_fn(np.empty((0, dimensions)))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(
            (block_fn(_to_matrix(batch["vector"], dimensions)) for batch in batches),
            zero_value,
        ).ravel()
        nonzero_indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": values[nonzero_indices]}
        )

    sums = (
        vectors_df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(zero_value.size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total.reshape(zero_value.shape)


def _select_valid_vectors(df: DataFrame, column: str, dimensions: int) -> DataFrame:
    return df.filter(is_valid_vector(column, dimensions)).select(
        _as_double_array(column).alias("vector")
    )


def _as_double_array(column: str) -> Column:
    return col(column).cast("array<double>")


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert the non-null vectors to a NumPy matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimensions)
    )
