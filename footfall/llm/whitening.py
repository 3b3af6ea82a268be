"""PCA whitening: project embeddings onto their principal axes and scale to unit variance.

Spark computes the mean in one pass and the scatter matrix of the centred vectors in a second. Only
these aggregates are collected, so driver memory depends on the embedding dimension alone.
Eigenvectors are computed in single precision and refined to double precision.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.eigenvectors import eigenpairs
from footfall.llm.vectors import matrix_to_list_array, sum_over_batches, vector_column

# A variance below this fraction of the largest variance, or a standard deviation below this
# fraction of the mean's norm, is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """Count, sums, mean and population covariance (divisor ``n``) of a set of vectors.

    For integer input, each of ``sums`` is exact, or None on 64-bit overflow.
    """

    n: int
    sums: list[float | None]
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """PCA model with ``variances`` in descending order and matching unit columns in ``axes``."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each principal axis."""
        return self.variances / self.moments.covariance.trace()


def compute_moments(vectors: DataFrame) -> Moments:
    """Compute the mean and covariance of ``filter_valid_vectors`` output, including duplicates."""
    entries = vectors.select(F.posexplode("embedding").alias("place", "entry"))
    stats = entries.groupBy("place").agg(
        F.count("*"), F.try_sum("entry"), F.avg("entry")
    )
    if not (stats_rows := sorted(stats.collect())):
        return Moments(0, [], np.zeros(0), np.zeros((0, 0)))
    _, (n, *_), sums, means = zip(*stats_rows, strict=True)
    mean = np.array(means)

    def compute_scatter(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return centred.T @ centred

    scatter = sum_over_batches(
        vectors, compute_scatter, np.zeros((len(mean), len(mean)))
    )
    return Moments(n, list(sums), mean, (scatter + scatter.T) / (2 * n))


def fit_whitening(vectors: DataFrame, components: int | None = None) -> WhiteningModel:
    """Fit the top ``components`` principal axes (default: all) to ``filter_valid_vectors`` output.

    Zero-variance axes can't be scaled and are dropped, so empty input or a single vector yields no
    axes. Axes with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    moments = compute_moments(vectors)
    variances, axes = eigenpairs(moments.covariance)
    threshold = max(
        _ROUNDING_TOLERANCE * variances.max(initial=0),
        _ROUNDING_TOLERANCE**2 * moments.mean @ moments.mean,
    )
    n_axes = np.sum(variances[:components] > threshold)
    return WhiteningModel(moments, variances[:n_axes], axes[:, :n_axes])


def with_whitened(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``: the centred embedding projected onto each axis, in standard deviations.

    The result is null if the embedding is null, non-finite or does not match the model's dimension.
    Rows are transformed independently without a shuffle, so duplicates are preserved.
    """
    projection = model.axes / np.sqrt(model.variances)
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.moments.mean, projection)
    )

    def whiten(matrix: np.ndarray) -> pa.Array:
        mean, projection = broadcast_params.value
        return matrix_to_list_array((matrix - mean) @ projection)

    return df.withColumn(
        "whitened", vector_column(len(projection), whiten, "array<double>")
    )


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Expects the output of ``filter_valid_vectors``.
    """
    whitened = with_whitened(vectors, model).select(
        F.col("whitened").alias("embedding")
    )
    covariance = compute_moments(whitened).covariance
    return float(abs(covariance - np.eye(len(covariance))).max(initial=0))
