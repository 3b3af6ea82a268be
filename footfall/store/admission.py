"""A table's erasure and expiry records, and the rules that reject incoming events based on them.

Staged rows carry a ``reason``, which is null until a rule rejects them. The first matching rule
sets it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.events import customer_id_hash
from footfall.functions.time import time_literal
from footfall.operators.cleaning import extract_customer_ids
from footfall.operators.joins import lookup
from footfall.operators.sessions import (
    CELL_COLUMN,
    SESSION_KEY,
    join_cell_labels,
    assign_session_ids,
    aggregate_time_cells,
)
from footfall.schema import CLEAN_EVENTS_SCHEMA, STORED_SESSIONS_SCHEMA
from footfall.sources.scratch import materialize
from footfall.sources.tables import FolderTable
from footfall.store.customer_table import CustomerTable

# Optional columns that identify the source of an incoming event.
LINEAGE_COLUMNS = {"file_name": "string", "batch_no": "int", "delivery_id": "bigint"}


def stage_events(events: DataFrame) -> DataFrame:
    """Select ``LINEAGE_COLUMNS`` (null if absent), the nine clean columns and a null ``reason``."""
    lineage_cols = (
        (F.col(name) if name in events.columns else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in LINEAGE_COLUMNS.items()
    )
    event_cols = (
        F.col(field.name).cast(field.dataType) for field in CLEAN_EVENTS_SCHEMA
    )
    return events.select(
        *lineage_cols, *event_cols, F.lit(None).cast("string").alias("reason")
    )


def reject_where(staged: DataFrame, reason: str, condition: Column) -> DataFrame:
    return staged.withColumn("reason", F.coalesce("reason", F.when(condition, reason)))


def filter_accepted(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNull())


class RetentionRecord:
    """Retention state: hashes of ``erased`` customer ids and summaries of ``expired`` sessions.

    Both are written before any event is deleted, and persist after the event table is dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.erased = FolderTable(spark, f"{folder}/erased_customers", "digest string")
        self.expired = CustomerTable(
            spark, f"{folder}/expired_sessions", STORED_SESSIONS_SCHEMA
        )

    @property
    def cutoff(self) -> datetime | None:
        """The retention cutoff, or None if no expiry has run. No stored session ends before it."""
        cutoff = self.expired.properties.get("cutoff")
        return cutoff and datetime.fromisoformat(cutoff)

    def is_blank(self) -> bool:
        return not self.erased.exists() and self.cutoff is None

    def note_erasures(self, requests: DataFrame) -> None:
        self.erased.create()
        digests = requests.select(customer_id_hash()).dropna().distinct()
        new_digests = materialize(
            digests.join(self.erased.read(), "digest", "left_anti")
        )
        if not new_digests.isEmpty():
            self.erased.append(new_digests)

    def note_expiry(
        self, sessions: DataFrame, cutoff: datetime, timeout: float | None
    ) -> None:
        """Atomically record the cutoff and any session summaries not yet stored."""
        self.expired.create()
        join_keys = [*SESSION_KEY, "session_start"]
        new_sessions = materialize(
            sessions.join(self.expired.read(), join_keys, "left_anti")
        )
        if cutoff != self.cutoff or not new_sessions.isEmpty():
            properties = {"cutoff": cutoff.isoformat(), "timeout_minutes": timeout}
            self.expired.add(new_sessions, properties=properties)

    def check_timeout(self, timeout_minutes: float) -> None:
        recorded_timeout = self.expired.properties.get("timeout_minutes")
        if recorded_timeout not in (None, timeout_minutes) and self.expired.folders():
            raise ValueError(
                "Sessions that have expired can't be moved to another timeout."
            )

    def bar_erased(self, staged: DataFrame) -> DataFrame:
        """Reject the events of ``erased`` customers."""
        if not self.erased.exists():
            return staged
        erased = self.erased.read().withColumn("is_erased", F.lit(True))
        flagged = lookup(
            staged.select("*", customer_id_hash()), erased, ["digest"], "left"
        )
        return reject_where(flagged, "erased", F.col("is_erased")).select(
            staged.columns
        )

    def erased_lines(self, rejected: DataFrame) -> DataFrame:
        """Return each distinct ``line`` that references an ``erased`` customer."""
        line_digests = extract_customer_ids(rejected).select("line", customer_id_hash())
        return (
            lookup(line_digests, self.erased.read(), ["digest"], "left_semi")
            .select("line")
            .distinct()
        )

    def blank_erased(self, rejected: DataFrame) -> DataFrame:
        """Null out the ``erased_lines``. Their rows are kept so that per-file counts reconcile."""
        if not self.erased.exists():
            return rejected
        erased = self.erased_lines(rejected).withColumn("is_erased", F.lit(True))
        redacted_line = F.when(F.col("is_erased").isNull(), F.col("line"))
        return (
            lookup(rejected, erased, ["line"], "left")
            .withColumn("line", redacted_line)
            .drop("is_erased")
        )

    def bar_expired(self, staged: DataFrame) -> DataFrame:
        """Reject as ``expired`` any event at or before its customer's last expired event."""
        if self.cutoff is None:
            return staged
        is_expired = F.col("timestamp") <= F.col("expired_until")
        return reject_where(self._with_past(staged), "expired", is_expired).select(
            staged.columns
        )

    def bar_old(
        self, staged: DataFrame, stored_spans: DataFrame | None, timeout: float
    ) -> DataFrame:
        """Apply ``bar_expired``, then reject sessions that end before the cutoff as ``too_old``.

        Sessions are built from the accepted events and ``stored_spans``, so an event from before
        the cutoff is accepted if its session extends to the cutoff.
        """
        if self.cutoff is None:
            return staged
        staged = materialize(self.bar_expired(staged))
        spans = aggregate_time_cells(filter_accepted(staged), timeout).withColumn(
            "is_offered", F.lit(True)
        )
        if stored_spans is not None:
            spans = spans.unionByName(stored_spans, allowMissingColumns=True)
        session_end = F.max("session_end").over(Window.partitionBy(*SESSION_KEY))
        old_cells = (
            assign_session_ids(spans, timeout)
            .withColumn("is_old", session_end < time_literal(self.cutoff))
            .where(F.col("is_offered") & F.col("is_old"))
            .select("customer_id", CELL_COLUMN, "events", "is_old")
        )
        flagged = reject_where(
            join_cell_labels(staged, old_cells, timeout), "too_old", F.col("is_old")
        )
        return materialize(flagged.select(staged.columns))

    def number(self, spans: DataFrame, timeout_minutes: float) -> DataFrame:
        """Apply ``assign_session_ids``, continuing from each customer's expired sessions.

        Expired sessions are closed and cannot be extended.
        """
        if self.cutoff is None:
            return assign_session_ids(spans, timeout_minutes)
        is_expired = F.coalesce(
            F.col("session_end") <= F.col("expired_until"), F.lit(False)
        )
        return (
            assign_session_ids(
                self._with_past(spans).where(~is_expired), timeout_minutes
            )
            .withColumn("session_id", F.col("session_id") + F.zeroifnull("n_expired"))
            .drop("n_expired", "expired_until")
        )

    def sessionize(self, events: DataFrame, timeout_minutes: float) -> DataFrame:
        """Assign each event a ``session_id`` using ``number``.

        ``events`` must include all retained events of the customers it covers.
        """
        cells = self.number(
            aggregate_time_cells(events, timeout_minutes), timeout_minutes
        )
        labels = cells.select("customer_id", CELL_COLUMN, "events", "session_id")
        return join_cell_labels(events.drop("session_id"), labels, timeout_minutes)

    def _with_past(self, df: DataFrame) -> DataFrame:
        expiry_stats = (
            self.expired.of_customers(df)
            .groupBy("customer_id")
            .agg(
                F.count("*").alias("n_expired"),
                F.max("session_end").alias("expired_until"),
            )
        )
        return lookup(df, expiry_stats, ["customer_id"], "left")
