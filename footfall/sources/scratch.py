"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return ``output_folder`` if given, otherwise a new path under the checkpoint folder."""
    return output_folder or f"{get_checkpoint_folder(spark)}/output-{uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> str:
    """Create a shared folder, deleted when the enclosing ``scratch_scope`` or application exits."""
    return _create_scoped_folder(spark).path


def _create_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    scope = _scope.get()
    if scope is not None:
        scope.callback(folder.discard)
    return folder


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary folder as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives downstream plans accurate size
    statistics and column pruning. See ``create_temporary_folder`` for the folder's lifetime.
    """
    return _materialize(df, create_temporary_folder(df.sparkSession), compression)


def materialized(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate folders."""

    @wraps(compute)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_temporary_folder(df.sparkSession)
        with scratch_scope():
            return _materialize(compute(df, *args, **kwargs), folder)

    return wrapper


class IterationCheckpointer:
    """Checkpoints each iteration's state, then deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: TemporaryFolder | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _create_scoped_folder(self._spark)
        checkpoint_df = _materialize(df, self._folder.path)
        if previous_folder is not None:
            previous_folder.discard()
        return checkpoint_df


def _materialize(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(folder, mode="append", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete temporary folders created in the block on exit, so long runs don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
