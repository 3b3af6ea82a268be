"""Helpers for running NumPy and Arrow code on bounded-size slices inside Spark tasks."""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.runtime import shuffle_partitions

SLICE_BYTES = 2 * 2**20
# Per-row overhead added to the text size, so that the row count of a slice is bounded too.
_ROW_BYTES = 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICES_PER_BATCH = 4

Batches = Iterator[pa.RecordBatch]


def slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES`` over strings or binaries, never splitting a value."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return runs((np.cumsum(sizes) - sizes) // SLICE_BYTES)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
        yield from map(slice, [0, *boundaries], [*boundaries, len(values)])


def text_udf(
    compute: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``compute`` slice by slice, returning one value per text."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slices(texts):
                yield compute(texts[chunk])

    return F.arrow_udf(apply_to_slices, return_type)


def map_groups(
    rows: DataFrame, key: str, compute: Callable[[pa.Table], pa.Table], columns: str
) -> DataFrame:
    """Run ``applyInArrow`` on bounded-size groups that are cheap to shuffle but slow to process."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        return compute(group)

    return _repartition_and_group(rows, key).applyInArrow(apply_to_group, columns)


def map_cogroups(
    rows: DataFrame,
    others: DataFrame,
    key: str,
    compute: Callable[[pa.Table, pa.Table], pa.Table],
    columns: str,
) -> DataFrame:
    """Like ``map_groups``, for keys present in both DataFrames. Both sides can share a shuffle."""
    empty_table = to_arrow_schema(StructType.fromDDL(columns)).empty_table()

    def apply_to_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        return compute(left, right) if len(left) and len(right) else empty_table

    return (
        _repartition_and_group(rows, key)
        .cogroup(others.groupBy(key))
        .applyInArrow(apply_to_cogroup, columns)
    )


def _repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
    return rows.repartition(shuffle_partitions(rows.sparkSession), key).groupBy(key)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    sizes: Sequence[int] | np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def corpus_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to call ``prepare_session`` before it runs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        prepare_session(spark)
        return job(spark, *args, **kwargs)

    return wrapper


def prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and make this package importable.

    In local mode, the package root is added to the workers' ``PYTHONPATH``. On a cluster, install
    it on the executors or ship it with ``--py-files``. Operators never modify the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _SLICES_PER_BATCH * SLICE_BYTES)
    sc = spark.sparkContext
    package_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and package_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, package_root])
