"""Replay a stored table through a streaming job to backfill it or test a change.

The table is written to a source directory in increments. After each one, a new job instance resumes
from the checkpoint, processes the available data and stops, just as a scheduled run would.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from math import inf
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.log_files import LogFolder
from footfall.streaming.job import StreamJob

DEFAULT_INCREMENTS = 3

Job = TypeVar("Job", bound=StreamJob)


def _split_into_increments(
    df: DataFrame, sort_key: Column, n: int
) -> Iterator[DataFrame]:
    """Split ``df`` into up to ``n`` ranges of a non-null numeric key. Equal keys share a range."""
    sort_key = sort_key.cast("double")
    probabilities = [i / n for i in range(1, n)]
    boundaries = df.select(sort_key.alias("order")).approxQuantile(
        "order", probabilities, 0.01
    )
    for low, high in pairwise([-inf, *sorted(set(boundaries)), inf]):
        yield df.where((sort_key > low) & (sort_key <= high))


def replay_table(
    df: DataFrame,
    order_by: str,
    source_dir: str,
    job_factory: Callable[[], Job],
    n: int = DEFAULT_INCREMENTS,
) -> Job:
    """Replay ``df`` in ascending ranges of ``order_by`` and return the job from the last run."""
    for increment in _split_into_increments(df, F.col(order_by), n):
        increment.write.mode("append").parquet(source_dir)
        job = job_factory()
        job.catch_up(df.sparkSession.readStream.schema(df.schema).parquet(source_dir))
    return job


def replay_logs(
    lines: DataFrame,
    log_folder: LogFolder,
    job_factory: Callable[[], Job],
    n: int = DEFAULT_INCREMENTS,
) -> Job:
    """Replay archived ``lines`` as log files and return the job from the last run."""
    for increment in _split_into_increments(lines, F.hash("file_name"), n):
        log_folder.append(increment)
        job = job_factory()
        job.catch_up(log_folder.stream())
    return job
