"""Append, merge and session renumbering operations on the table of sessionized events."""

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.cleaning import identified, to_stored_schema
from footfall.operators.constraints import (
    enforce_constraints,
    filter_stored_by_id_range,
)
from footfall.operators.ranking import first_row_per_key
from footfall.operators.sessions import (
    CELL_COLUMN,
    SESSION_KEY,
    assign_session_ids,
    session_bounds,
    sessionize,
    aggregate_time_cells,
)
from footfall.runtime import run_concurrently
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import Table
from footfall.store.admission import filter_accepted, stage_events
from footfall.store.cell_index import (
    read_customer_cells,
    update_cell_index,
    build_cell_index,
)
from footfall.store.event_table import EventTable, apply_session_id_corrections
from footfall.vocabulary import TIMEOUT_MINUTES


def to_storage_format(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Sessionize the identified events in isolation and select the ten stored columns."""
    return to_stored_schema(sessionize(identified(events), timeout_minutes))


def iter_batches(deliveries: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each ``batch_no`` with its rows, in ascending order."""
    for (batch_no,) in sorted(deliveries.select("batch_no").distinct().collect()):
        yield batch_no, deliveries.where(F.col("batch_no") == batch_no)


def deduplicate_deliveries(deliveries: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest delivery of each id not in ``existing``, whose ids must be unique."""
    with_id = deliveries.where(F.col("id").isNotNull())
    earliest = first_row_per_key(with_id, "id", F.struct("batch_no", "delivery_id"))
    return earliest.join(
        filter_stored_by_id_range(existing, with_id).select("id"), "id", "left_anti"
    )


@scratch_scope()
def append_checked(table: Table, rows: DataFrame) -> None:
    """Append all of ``rows``, or raise ``ConstraintError`` and append none."""
    rows = materialize(to_stored_schema(rows))
    table.create()
    enforce_constraints(rows, table.read(), table.key_bits())
    table.append(rows)


@scratch_scope()
def merge_events(
    table: EventTable, events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> None:
    """Add identified events whose ids aren't stored yet, and renumber the sessions they affect.

    The result is equivalent to sessionizing the whole table at once with this timeout. Events
    rejected as ``erased``, ``expired`` or ``too_old`` are recorded in ``table.withheld`` instead.
    ``events`` is read more than once, so materialize it if it is expensive to compute.
    """
    retention = table.retention
    if not table.folders() and not table.properties and retention.is_blank():
        table.store(to_storage_format(events, timeout_minutes), timeout_minutes)
    else:
        EventMerge(
            table,
            retention.bar_erased(stage_events(identified(events))),
            timeout_minutes,
        ).commit()


class EventMerge:
    """An incremental merge. ``offered`` holds the staged rows after the final rejection rules.

    It reads only its customers' time cells, and writes only the new events and changed cells,
    unless the table was sessionized with a different timeout.
    """

    def __init__(self, table: EventTable, staged: DataFrame, timeout_minutes: float):
        if table.timeout_minutes != timeout_minutes:
            renumber_sessions(table, timeout_minutes)
        self._table = table
        self._timeout = timeout_minutes
        self._retention = table.retention
        self.offered = staged
        if self._retention.cutoff is not None:
            self.offered = self._retention.bar_old(
                staged, self._stored, timeout_minutes
            )

    def commit(self, **attach: DataFrame) -> None:
        """Record the rejected rows, then commit the rest with the side table rows in ``attach``."""
        table = self._table
        events = filter_accepted(self.offered)
        if all(rows.isEmpty() for rows in (events, *attach.values())):
            table.report(self.offered)
            return
        _, changed_cells = run_concurrently(
            table.spark,
            lambda: table.report(self.offered),
            lambda: materialize(self._changed_cells(events)),
        )
        corrections = changed_cells.where(F.col("new_id") != F.col("old_id"))
        if not corrections.isEmpty():
            attach["corrections"] = corrections.withColumn(
                "version", F.lit(table.version)
            )
        inserts = to_stored_schema(events.withColumn("session_id", F.lit(None)))
        table.commit(
            apply_session_id_corrections(inserts, changed_cells, self._timeout),
            attach=attach,
        )
        update_cell_index(
            table, changed_cells.withColumnRenamed("new_id", "session_id")
        )

    @cached_property
    def _stored(self) -> DataFrame:
        return read_customer_cells(self._table, filter_accepted(self.offered))

    def _changed_cells(self, events: DataFrame) -> DataFrame:
        """Return cells that gain events or change session, with their ``old_id`` and ``new_id``."""
        cells = (
            aggregate_time_cells(events, self._timeout)
            .unionByName(self._stored, allowMissingColumns=True)
            .repartition("customer_id")
            .groupBy("customer_id", CELL_COLUMN)
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("events").alias("events"),
                F.max("session_id").alias("old_id"),
                F.bool_or(F.col("session_id").isNull()).alias("has_new"),
            )
        )
        return (
            self._retention.number(cells, self._timeout)
            .withColumnRenamed("session_id", "new_id")
            .where(F.col("has_new") | (F.col("new_id") != F.col("old_id")))
        )


@scratch_scope()
def renumber_sessions(table: EventTable, timeout_minutes: float) -> None:
    """Recompute stored session ids with ``timeout_minutes``, to change the timeout or repair them.

    Only the week partitions in which a written session id changes are rewritten.
    """
    retention = table.retention
    retention.check_timeout(timeout_minutes)
    stored_cells = build_cell_index(table.read_as_written(), timeout_minutes)
    stale_cells = materialize(
        retention.number(
            stored_cells.withColumnRenamed("session_id", "old_id"), timeout_minutes
        )
        .withColumnRenamed("session_id", "new_id")
        .where(F.col("new_id") != F.col("old_id"))
    )
    weeks = table.weeks_of(stale_cells, timeout_minutes)
    rows = apply_session_id_corrections(
        table.read_as_written(weeks), stale_cells, timeout_minutes
    )
    table.commit(rows, weeks, clear=["corrections"], timeout_minutes=timeout_minutes)


def build_session_id_map(stored: DataFrame, longer_timeout_minutes: float) -> DataFrame:
    """Map each stored session to the session that contains it under a longer timeout."""
    old_sessions = session_bounds(stored).withColumnRenamed(
        "session_id", "old_session_id"
    )
    return assign_session_ids(old_sessions, longer_timeout_minutes).select(
        "customer_id",
        "old_session_id",
        F.col("session_id").alias("new_session_id"),
        "events",
        F.count("*").over(Window.partitionBy(*SESSION_KEY)).alias("merged_sessions"),
    )
