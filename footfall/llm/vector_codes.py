"""Product quantization: compress embeddings to one byte per subvector.

Each subspace has a codebook trained by k-means on all rows. Each iteration broadcasts the
fixed-size codebooks and sums the subvectors assigned to each centroid before the shuffle.
Embeddings are integers (see ``quantize_embeddings``), so sums are exact and results do not depend
on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import add_struct_fields
from footfall.llm.slice_search import SlicedCodebook
from footfall.llm.tasks import struct_array
from footfall.llm.vectors import (
    matrix_to_list_array,
    sum_over_batches,
    vector_column,
    restore_nulls,
)

MAX_ENTRIES = 256

_CODE_SCHEMA = "struct<code: binary, error: bigint>"


@dataclass(frozen=True)
class Codebooks:
    """Per-subspace codebooks. Row ``k`` of ``entries`` concatenates centroid ``k`` of each one."""

    entries: np.ndarray
    n_parts: int

    def parts(self) -> list[np.ndarray]:
        return np.array_split(self.entries, self.n_parts, axis=1)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest-centroid indices and its total squared distance to them."""
        if vectors.dtype.kind != "i":
            raise TypeError("Embeddings must be whole numbers; see on_grid.")
        max_abs = isqrt(2**59 // self.entries.shape[1])
        if any(
            (abs(values.astype(float)) > max_abs).any()
            for values in (vectors, self.entries)
        ):
            raise OverflowError(
                f"Entries beyond {max_abs} give distances of over 64 bits."
            )
        subvectors = np.array_split(vectors.astype(np.int64), self.n_parts, axis=1)
        nearest = (
            codebook.nearest(part) for codebook, part in zip(self._searches, subvectors)
        )
        indices, distances = zip(*nearest, strict=True)
        return np.column_stack(indices).astype(np.uint8), sum(distances)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.hstack(
            [codebook[indices] for codebook, indices in zip(self.parts(), codes.T)]
        )

    @cached_property
    def _searches(self) -> list[SlicedCodebook]:
        return list(map(SlicedCodebook, self.parts()))


def train_codebooks(
    vectors: DataFrame, n_parts: int = 4, size: int = MAX_ENTRIES, iterations: int = 4
) -> Codebooks:
    """Train codebooks with k-means on all rows returned by ``filter_valid_vectors``.

    Centroids are initialized from the vectors with the lowest ``vec_id``, with null ids last and
    ties broken by embedding. Each iteration moves a centroid to the floored mean of its assigned
    subvectors; a centroid with none is unchanged. Duplicate rows count each time. Fewer than
    ``size`` rows produce fewer centroids, and empty input produces none. If the dimensions do not
    divide evenly, the first subvectors each get one extra dimension.
    """
    if n_parts < 1 or not 1 <= size <= MAX_ENTRIES:
        raise ValueError(
            f"There must be a part, and from 1 to {MAX_ENTRIES} entries for each."
        )
    seeds = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .select("embedding")
        .take(size)
    )
    if not seeds:
        return Codebooks(np.zeros((0, n_parts), np.int64), n_parts)
    codebooks = Codebooks(np.array([row.embedding for row in seeds], np.int64), n_parts)
    for _ in range(iterations):
        codebooks = _update_centroids(codebooks, vectors)
    return codebooks


def with_codes(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one nearest-centroid byte per subvector) and ``error`` (squared distance).

    Ties resolve to the lower index. Both columns are null if the embedding is null, contains a null
    or does not match the codebooks' dimensions, or if the codebooks are empty. Rows are processed
    independently with no shuffle, so duplicate rows are preserved.
    """
    n_centroids, dimensions = codebooks.entries.shape
    codebooks_bc = df.sparkSession.sparkContext.broadcast(codebooks)

    def encode(vectors: np.ndarray) -> pa.Array:
        codes, errors = codebooks_bc.value.encode(vectors)
        return struct_array(code=pa.array(map(bytes, codes), pa.binary()), error=errors)

    encoded = (
        vector_column(dimensions, encode, _CODE_SCHEMA)
        if n_centroids
        else F.lit(None).cast(_CODE_SCHEMA)
    )
    return add_struct_fields(df, encoded)


def with_decoded(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the embedding reconstructed from ``code``, or null for a null code."""
    codebooks_bc = df.sparkSession.sparkContext.broadcast(codebooks)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for codes in batches:
            indices = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
            vectors = codebooks_bc.value.decode(
                indices.reshape(-1, codebooks_bc.value.n_parts)
            )
            yield restore_nulls(matrix_to_list_array(vectors), like=codes)

    return df.withColumn("decoded", F.arrow_udf(decode, "array<bigint>")("code"))


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)
    shape = codebooks.entries.shape
    widths = [codebook.shape[1] for codebook in codebooks.parts()]

    def compute_sums_and_counts(matrix: np.ndarray) -> np.ndarray:
        codes, _ = codebooks_bc.value.encode(matrix)
        flat_idx = np.repeat(codes.astype(np.int64), widths, axis=1) * shape[
            1
        ] + np.arange(shape[1])
        sums = np.zeros(np.prod(shape), np.int64)
        np.add.at(sums, flat_idx.ravel(), matrix.ravel())
        counts = np.bincount(flat_idx.ravel(), minlength=len(sums))
        return np.concatenate([sums, counts]).reshape(-1, shape[1])

    zeros = np.zeros((2 * shape[0], shape[1]), np.int64)
    sums, counts = np.split(
        sum_over_batches(vectors, compute_sums_and_counts, zeros), 2
    )
    codebooks_bc.destroy()
    means = np.floor_divide(
        sums, counts, out=codebooks.entries.copy(), where=counts > 0
    )
    return Codebooks(means, codebooks.n_parts)
