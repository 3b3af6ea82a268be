"""Helpers to validate and quantize an ``embedding`` array column and batch it into matrices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tasks import Batches, list_array


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose embedding is finite and has the most common length among finite embeddings.

    Embeddings that are null, empty or contain a null are dropped. If two lengths are equally
    common, the larger is used. All columns and duplicate rows are preserved.
    """
    size = F.size("embedding")
    finite_df = df.where(F.forall("embedding", _is_finite) & (size > 0))
    size_counts = finite_df.groupBy(size.alias("size")).count()
    most_common = size_counts.orderBy(F.desc("count"), F.desc("size")).first()
    return (
        df.where(_is_valid_embedding(most_common["size"]))
        if most_common
        else df.limit(0)
    )


def quantize_embeddings(df: DataFrame, scale: int) -> DataFrame:
    """Quantize each element to ``floor(value * scale)``. Non-finite values become null."""

    def quantize(entry: Column) -> Column:
        return F.when(_is_finite(entry), F.floor(entry.cast("double") * scale))

    return df.withColumn("embedding", F.transform("embedding", quantize))


def vector_column(
    dimensions: int, compute: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    """Apply ``compute`` to each batch of embeddings as a matrix, returning one value per row.

    The result is null unless the embedding is finite and has length ``dimensions``.
    """

    def apply_to_batch(embeddings: pa.Array) -> pa.Array:
        shape = (len(embeddings) - embeddings.null_count, dimensions)
        return restore_nulls(
            compute(embeddings.flatten().to_numpy().reshape(shape)), like=embeddings
        )

    valid_embedding = F.when(_is_valid_embedding(dimensions), F.col("embedding"))
    return F.arrow_udf(apply_to_batch, return_type)(valid_embedding)


def sum_over_batches(
    df: DataFrame, compute: Callable[[np.ndarray], np.ndarray], zeros: np.ndarray
) -> np.ndarray:
    """Sum ``compute`` over batches of already validated embeddings, in the shape of ``zeros``.

    Each task shuffles a single partial sum, and only the total is collected to the driver.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(compute, _iter_matrices(batches)))
        if np.ndim(total):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "values": matrix_to_list_array(total)}
            )

    element_type = "double" if zeros.dtype.kind == "f" else "bigint"
    cell_sums = (
        df.select("embedding")
        .mapInArrow(sum_partition, f"row bigint, values array<{element_type}>")
        .select("row", F.posexplode("values").alias("column", "value"))
        .groupBy("row", "column")
        .sum("value")
    )
    row, column, value = map(np.asarray, cell_sums.toArrow().columns)
    total = zeros.copy()
    total[row, column] = value
    return total


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def restore_nulls(values: pa.Array, like: pa.Array) -> pa.Array:
    """Scatter ``values`` into the non-null positions of ``like``, leaving nulls elsewhere."""
    is_null = np.asarray(like.is_null())
    return values.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))


def _iter_matrices(batches: Batches) -> Iterator[np.ndarray]:
    for batch in filter(len, batches):
        yield batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)


def _is_finite(entry: Column) -> Column:
    return F.abs(entry.cast("double")) < float("inf")


def _is_valid_embedding(dimensions: int) -> Column:
    return (F.size("embedding") == dimensions) & F.forall("embedding", _is_finite)
