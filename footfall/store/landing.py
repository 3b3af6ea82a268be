"""Ingest raw logs as clean events, in loads that can be interrupted at any point and resumed."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.cleaning import clean_events, prepare_lines_for_load
from footfall.schema import CLEAN_EVENTS_SCHEMA
from footfall.sources.literals import create_single_column_df
from footfall.sources.log_files import LogFolder
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import FolderTable

FILES_PER_LOAD = 10_000


class LandingZone:
    """Each load first writes its ``events`` and then checkpoints its files in ``finished``.

    Loads are numbered by the checkpoint version, and each writes its own partition. If a load
    fails before checkpointing, the next one reuses its number and overwrites its rows.
    """

    def __init__(self, logs: LogFolder, folder: str):
        self.spark = logs.spark
        # List names first, so a file that arrives between the calls isn't listed without its lines.
        self._names = logs.file_names()
        self._lines = logs.read()
        self.events = FolderTable(
            logs.spark,
            f"{folder}/landed_events",
            f"file_name string, {CLEAN_EVENTS_SCHEMA.toDDL()}",
        )
        self.finished = FolderTable(
            logs.spark, f"{folder}/finished_files", "file_name string, lines bigint"
        )
        self.events.create()
        self.finished.create()

    def run(self, max_files: int = sys.maxsize) -> int:
        """Ingest up to ``max_files`` pending log files and return the number ingested."""
        n_ingested = 0
        while file_names := self.pending(min(FILES_PER_LOAD, max_files - n_ingested)):
            with scratch_scope():
                self.finished.append(self.write(file_names))
            n_ingested += len(file_names)
        return n_ingested

    def pending(self, limit: int) -> list[str]:
        """Return the first ``limit`` unprocessed log file names, in sorted order."""
        pending_files = self._names.join(self.finished.read(), "file_name", "left_anti")
        return [name for (name,) in pending_files.orderBy("file_name").take(limit)]

    def write(self, file_names: Sequence[str]) -> DataFrame:
        """Read only these log files, write their events, and return line counts to checkpoint."""
        lines = materialize(
            prepare_lines_for_load(
                self._lines.where(F.col("file_name").isin(*file_names))
            )
        )
        self.events.put(
            f"load-{self.finished.version}", clean_events(lines, "file_name")
        )
        line_counts = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
        files = create_single_column_df(self.spark, file_names, "file_name string")
        return files.join(line_counts, "file_name", "left").fillna(0, "lines")

    def report(self) -> DataFrame:
        """Return each finished file's line count, event count, and first and last event time."""
        event_stats = (
            self.events.read()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("landed_events"),
                F.min("timestamp").alias("first_time"),
                F.max("timestamp").alias("last_time"),
            )
        )
        return (
            self.finished.read()
            .join(event_stats, "file_name", "left")
            .fillna(0, "landed_events")
        )
