"""Delete personal data from stored tables for erasure requests and retention expiry.

The library only deletes folders written by the running application. If folders from earlier runs
may still contain deleted data, these functions complete all other work and then raise
``IncompleteVacuumError`` listing those folders.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import date_of, time_literal
from footfall.operators.joins import lookup
from footfall.operators.order_metrics import stored_order_sessions
from footfall.operators.sessions import SESSION_KEY
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import FolderTable
from footfall.store.admission import filter_accepted
from footfall.store.event_table import SIDE_TABLE_SCHEMAS, EventTable


class IncompleteVacuumError(RuntimeError):
    """The rows were deleted, but superseded ``folders`` from earlier runs remain on disk."""

    def __init__(self, folders: Sequence[str]):
        self.folders = list(folders)
        super().__init__(
            f"To finish, delete these superseded folders: {' '.join(folders)}"
        )


@scratch_scope()
def erase_customers(
    requests: DataFrame,
    events: EventTable,
    *others: FolderTable,
    lines: FolderTable | None = None,
) -> None:
    """Delete all rows for each ``customer_id`` in ``requests`` and verify the deletion.

    Requests are recorded first so that later loads exclude these customers, including any not
    seen yet. Duplicate and null ids have no additional effect. Only affected partitions are
    rewritten, so the operation is idempotent and a rerun completes an interrupted erasure.
    In the rejected ``lines`` table, lines that reference an erased customer are set to null.
    """
    customer_ids = materialize(requests.select("customer_id").distinct())
    events.retention.note_erasures(customer_ids)
    events.settle()

    def join_requests(
        df: DataFrame, how: str, column: str = "customer_id"
    ) -> DataFrame:
        join_keys = customer_ids.select(
            F.col("customer_id").try_cast(df.schema[column].dataType)
        )
        return lookup(df, join_keys.dropna().toDF(column), [column], how)

    if (
        events.cells.exists()
        and not join_requests(events.cells.read(), "left_semi").isEmpty()
    ):
        events.cells.drop()
    for table in filter(FolderTable.exists, (events, events.expired, *others)):
        if partitions := table.partitions_of(join_requests(table.read(), "left_semi")):
            table.replace(
                join_requests(table.read(partitions), "left_anti"), partitions
            )
        if not join_requests(table.read(), "left_semi").isEmpty():
            raise RuntimeError(
                f"{table.path} still holds a customer who was to be erased."
            )
    for kind in filter(events.has_attached, SIDE_TABLE_SCHEMAS):
        for column in (
            name for name in events.attached(kind).columns if "customer_id" in name
        ):
            if not join_requests(
                side_df := events.attached(kind), "left_semi", column
            ).isEmpty():
                side_tables = {kind: join_requests(side_df, "left_anti", column)}
                events.commit(events.read(()), clear=side_tables, attach=side_tables)
    if lines is not None:
        if lines.exists() and not events.retention.erased_lines(lines.read()).isEmpty():
            lines.replace(events.retention.blank_erased(lines.read()))
        others = (*others, lines)
    _vacuum_or_raise(events, *others)


@scratch_scope()
def expire_sessions(events: EventTable, cutoff: datetime) -> None:
    """Replace the events of each session that ended before ``cutoff`` with one summary row.

    Session ids are preserved because later merges and reports include the summaries. The cutoff is
    persisted even if nothing has expired yet, and never decreases. It is recorded first, together
    with the summaries, so the next run completes an interrupted one.
    """
    events.settle()
    retention = events.retention
    cutoff = max(cutoff, retention.cutoff or cutoff)
    is_expired = F.col("session_end") < time_literal(cutoff)
    expired_sessions = materialize(
        stored_order_sessions(events.read()).where(is_expired)
    )
    retention.note_expiry(expired_sessions, cutoff, events.timeout_minutes)

    dates = F.explode(F.sequence(date_of("session_start"), date_of("session_end")))
    if partitions := events.partitions_of(
        expired_sessions.select(dates.alias("timestamp"))
    ):
        events.cells.drop()
        expired_events, retained_events = (
            lookup(
                events.read(partitions),
                expired_sessions.select(*SESSION_KEY),
                SESSION_KEY,
                how,
            )
            for how in ("left_semi", "left_anti")
        )
        side_tables = {}
        if events.has_attached("claims"):
            claims = events.attached("claims").join(expired_events, "id", "left_anti")
            claims = retention.bar_expired(claims.withColumn("reason", F.lit(None)))
            side_tables["claims"] = filter_accepted(claims)
        events.commit(
            retained_events, partitions, clear=side_tables, attach=side_tables
        )
    _vacuum_or_raise(events)


def _vacuum_or_raise(*tables: FolderTable) -> None:
    if stale_folders := [folder for table in tables for folder in table.vacuum()]:
        raise IncompleteVacuumError(stale_folders)
