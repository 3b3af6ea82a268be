"""The event table, with merge-on-read session id corrections for late-arriving events.

One late event can shift the ids of all its customer's later sessions. Rewriting those events
would soon mean rewriting the table for every delivery. Instead, events stay as written and a
narrow log of *corrections*, one row per time cell, is joined at read time. The log is updated in
the same commit as the events. ``settle`` applies it to the data files.
"""

import logging
from collections.abc import Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.time import date_of, minutes_interval, week_of
from footfall.operators.constraints import ConstraintError, filter_stored_by_id_range
from footfall.operators.joins import lookup
from footfall.operators.order_metrics import stored_order_sessions
from footfall.operators.sessions import (
    CELL_COLUMN,
    SESSION_KEY,
    join_cell_labels,
    aggregate_time_cells,
    with_duration,
)
from footfall.runtime import run_concurrently
from footfall.schema import CLEAN_EVENTS_SCHEMA, STORED_EVENTS_SCHEMA
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import FolderTable, Position
from footfall.store.admission import RetentionRecord, filter_accepted, stage_events
from footfall.store.customer_table import CustomerTable
from footfall.vocabulary import ORDER, TIMEOUT_MINUTES

logger = logging.getLogger(__name__)

# Side tables committed atomically with the events. ``version`` is the table version at write time.
SIDE_TABLE_SCHEMAS = {
    "corrections": f"""
        customer_id string, {CELL_COLUMN} timestamp_ntz, events bigint, new_id bigint, version int
    """,
    "claims": f"""
        version int, batch_no int, delivery_id bigint, is_stored boolean,
        {", ".join(f"{field.name} {field.dataType.simpleString()}" for field in CLEAN_EVENTS_SCHEMA)}
    """,
    "withdrawals": """
        batch_no int, id bigint, change string, old_customer_id string, old_session_id bigint,
        new_customer_id string, new_session_id bigint
    """,
}
_CELL_INDEX_SCHEMA = f"""
    customer_id string, {CELL_COLUMN} timestamp_ntz, session_start timestamp_ntz,
    session_end timestamp_ntz, events bigint, session_id bigint, version int
"""
_REJECTED_SCHEMA = (
    "file_name string, batch_no int, delivery_id bigint, id bigint, reason string"
)


class EventTable(FolderTable):
    """Events in the ten-column stored schema at ``path``, partitioned by week."""

    def __init__(self, spark: SparkSession, path: str):
        week = week_of("timestamp")
        hour = F.hour("timestamp")
        super().__init__(
            spark, path, STORED_EVENTS_SCHEMA, week, max_scans=8, spread_by=hour
        )

    @property
    def timeout_minutes(self) -> float | None:
        """The timeout used to assign the session ids, if recorded."""
        return self.properties.get("timeout_minutes")

    @property
    def retention(self) -> RetentionRecord:
        """The erasure and expiry records enforced on every load, even after a ``drop``."""
        return RetentionRecord(self.spark, self.path)

    @property
    def expired(self) -> FolderTable:
        """The summaries of sessions whose events have expired."""
        return self.retention.expired

    @property
    def withheld(self) -> FolderTable:
        """The lineage, id and ``reason`` of every event rejected by a load."""
        return FolderTable(self.spark, f"{self.path}/withheld_events", _REJECTED_SCHEMA)

    @property
    def cells(self) -> CustomerTable:
        """The per-customer time cell index maintained by merges; see ``cell_index``."""
        return CustomerTable(self.spark, f"{self.path}/time_cells", _CELL_INDEX_SCHEMA)

    def key_bits(self) -> int:
        return 64

    def drop(self) -> None:
        self.cells.drop()
        self.withheld.drop()
        super().drop()

    @scratch_scope()
    def store(
        self, sessionized: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
    ) -> None:
        """Overwrite the table with events that were sessionized with this timeout.

        Events rejected by the ``retention`` rules are recorded in ``withheld``.
        """
        if not (retention := self.retention).is_blank():
            retention.check_timeout(timeout_minutes)
            staged = self._screen(sessionized, None, timeout_minutes)
            self.report(staged)
            sessionized = retention.sessionize(filter_accepted(staged), timeout_minutes)
        self.replace(sessionized, properties={"timeout_minutes": timeout_minutes})

    @scratch_scope()
    def append(self, df: DataFrame, position: Position | None = None) -> None:
        """Append all rows unchanged, or raise ``ConstraintError`` if ``retention`` rejects any."""
        if not self.retention.is_blank():
            timeout = (
                TIMEOUT_MINUTES
                if self.timeout_minutes is None
                else self.timeout_minutes
            )
            stored_spans = (
                aggregate_time_cells(self.read_as_written(), timeout)
                if self.exists()
                else None
            )
            if rejection_counts := _count_rejection_reasons(
                self._screen(df, stored_spans, timeout)
            ):
                raise ConstraintError(rejection_counts)
        super().append(df, position)

    def report(self, staged: DataFrame) -> None:
        """Append staged rows with a ``reason`` to ``withheld``, skipping those already recorded."""
        if rejection_counts := _count_rejection_reasons(staged):
            rejected_table = self.withheld
            rejected_table.create()
            rejected = staged.dropna(subset="reason").select(
                rejected_table.schema.names
            )
            existing = filter_stored_by_id_range(rejected_table.read(), rejected).union(
                rejected_table.read().where("id IS NULL")
            )
            rejected_table.append(
                lookup(rejected.distinct(), existing, rejected.columns, "left_anti")
            )
            logger.info(
                "Withheld events: %s; see %s", rejection_counts, rejected_table.path
            )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        events = self.read_as_written(partitions)
        if not self.has_attached("corrections"):
            return events
        return apply_session_id_corrections(
            events, self.corrections(), self.timeout_minutes
        )

    def read_as_written(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read without applying corrections, for callers that tolerate stale session ids."""
        return super().read(partitions)

    def sessions(self, order_event: str = ORDER) -> DataFrame:
        """Return all sessions by stored id with their ``order_time``, including expired ones."""
        sessions = stored_order_sessions(self.read(), order_event)
        expired = self.expired
        if not expired.exists():
            return sessions
        # An interrupted expiry can leave sessions that are both summarized and still stored.
        retained = sessions.join(
            expired.read(), [*SESSION_KEY, "session_start"], "left_anti"
        )
        return retained.unionByName(with_duration(expired.read()))

    def corrections(self) -> DataFrame:
        """Return the latest ``new_id`` of each time cell whose events have a stale session id.

        It is null for an emptied cell, so that later events keep the id they are written with.
        """
        return (
            self.attached("corrections")
            .groupBy("customer_id", CELL_COLUMN)
            .agg(
                F.max("events").alias("events"),
                F.max_by("new_id", "version").alias("new_id"),
            )
        )

    def has_attached(self, side_table: str) -> bool:
        return bool(self._attached_folders(side_table))

    def attached(self, side_table: str) -> DataFrame:
        return self.spark.read.schema(SIDE_TABLE_SCHEMAS[side_table]).parquet(
            *self._attached_folders(side_table)
        )

    def commit(
        self,
        df: DataFrame,
        weeks: Collection[str] = (),
        clear: Collection[str] = (),
        attach: Mapping[str, DataFrame] | None = None,
        superseded: Collection[str] = (),
        **properties: Any,
    ) -> None:
        """Atomically replace the ``weeks`` partitions and ``superseded`` folders with ``df``,
        truncate the side tables in ``clear``, then append to those in ``attach`` (see
        ``SIDE_TABLE_SCHEMAS``). The caller must ensure that the rows pass the admission rules.
        """
        side_folders = self.properties.get("attached", {}) | {
            side_table: [] for side_table in clear
        }
        attach = attach or {}
        writers = (
            side_df.select(_get_side_table_columns(side_table)).write
            for side_table, side_df in attach.items()
        )
        write_tasks = (partial(self._write_folder, writer) for writer in writers)
        written, *folder_names = run_concurrently(
            self.spark, partial(self._write, df), *write_tasks
        )
        for side_table, folder_name in zip(attach, folder_names, strict=True):
            side_folders[side_table] = [*side_folders.get(side_table, ()), folder_name]
        self._swap_in(
            written, weeks, None, {**properties, "attached": side_folders}, superseded
        )

    def weeks_of(self, cells: DataFrame, cell_minutes: float) -> list[str]:
        """Return the week partitions overlapped by time cells of the given width."""
        dates = F.sequence(
            date_of(CELL_COLUMN),
            date_of(F.col(CELL_COLUMN) + minutes_interval(cell_minutes)),
        )
        return self.partitions_of(cells.select(F.explode(dates).alias("timestamp")))

    def settle(self) -> None:
        """Rewrite the week partitions that have corrections, so that reads need no join."""
        if self.has_attached("corrections"):
            weeks = self.weeks_of(self.attached("corrections"), self.timeout_minutes)
            self.commit(self.read(weeks), weeks, clear=["corrections"])

    def compact(self, file_bytes: int) -> None:
        self.settle()
        if len(self._attached_folders("claims")) > 1:
            claims = {"claims": self.attached("claims").orderBy("id")}
            self.commit(self.read(()), clear=claims, attach=claims)
        super().compact(file_bytes)
        if self.withheld.exists():
            self.withheld.compact(file_bytes)
        if self.cells.properties.get("events_version") != self.version:
            self.cells.drop()

    def unused_folders(self) -> list[str]:
        related_tables = (self.expired, self.cells, self.withheld)
        return super().unused_folders() + [
            f for table in related_tables for f in table.unused_folders()
        ]

    def _screen(
        self, events: DataFrame, stored_spans: DataFrame | None, timeout: float
    ) -> DataFrame:
        retention = self.retention
        staged = materialize(retention.bar_erased(stage_events(events)))
        return retention.bar_old(staged, stored_spans, timeout)


def apply_session_id_corrections(
    events: DataFrame, cells: DataFrame, timeout_minutes: float
) -> DataFrame:
    """Replace each event's ``session_id`` with the ``new_id`` of its time cell, if there is one."""
    labels = cells.select("customer_id", CELL_COLUMN, "events", "new_id")
    labelled = join_cell_labels(events, labels, timeout_minutes)
    session_id = F.coalesce("new_id", "session_id")
    return labelled.withColumn("session_id", session_id).select(events.columns)


def _get_side_table_columns(side_table: str) -> list[str]:
    return StructType.fromDDL(SIDE_TABLE_SCHEMAS[side_table]).names


def _count_rejection_reasons(staged: DataFrame) -> dict[str, int]:
    return dict(staged.dropna(subset="reason").groupBy("reason").count().collect())
