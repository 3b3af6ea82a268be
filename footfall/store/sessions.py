"""A session table updated incrementally from new and late events, without reprocessing old ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.time import date_of, minutes_interval
from footfall.operators.cleaning import identified
from footfall.operators.measures import Measure
from footfall.operators.sessions import (
    SESSION_KEY,
    merge_spans,
    assign_session_ids,
    session_table,
    aggregate_time_cells,
    with_duration,
)
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import FolderTable, Position
from footfall.store.events import deduplicate_deliveries
from footfall.vocabulary import TIMEOUT_MINUTES

SPAN_SCHEMA = "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"
SPAN_KEY = ("customer_id", "session_start")

_CHANGE_LOG_SCHEMA = """
    customer_id bigint, session_start timestamp_ntz, change string,
    old_end timestamp_ntz, old_events bigint, new_end timestamp_ntz, new_events bigint
"""


@dataclass(frozen=True)
class SessionUpdate:
    """A change set of ``outdated`` sessions to delete and ``fresh`` sessions to insert."""

    outdated: DataFrame
    fresh: DataFrame
    longest_minutes: float

    def apply(self, table: FolderTable, position: Position) -> None:
        properties = {"longest_minutes": self.longest_minutes}
        table.update(self.outdated, self.fresh, SPAN_KEY, position, properties)

    def changes(self) -> DataFrame:
        """Return one insert, update or delete per key. A changed start is a delete plus insert."""
        old_df, new_df = (
            sessions.select(
                *SPAN_KEY,
                F.col("session_end").alias(f"{prefix}_end"),
                F.col("events").alias(f"{prefix}_events"),
            )
            for prefix, sessions in (("old", self.outdated), ("new", self.fresh))
        )
        change_type = (
            F.when(F.col("old_events").isNull(), "insert")
            .when(F.col("new_events").isNull(), "delete")
            .otherwise("update")
        )
        return old_df.join(new_df, list(SPAN_KEY), "full").withColumn(
            "change", change_type
        )


def read_nearby_partitions(
    table: FolderTable,
    time_col: str,
    events: DataFrame,
    before_minutes: float,
    after_minutes: float,
) -> DataFrame:
    """Read the partitions whose ``time_col`` range overlaps the given window around any event."""
    start = date_of(F.col("timestamp") - minutes_interval(before_minutes)).alias(
        "first"
    )
    end = date_of(F.col("timestamp") + minutes_interval(after_minutes)).alias("last")
    dates = F.explode(F.sequence("first", "last")).alias(time_col)
    return table.read(
        table.partitions_of(events.select(start, end).distinct().select(dates))
    )


def plan_update(
    table: FolderTable,
    events: DataFrame,
    timeout_minutes: float = TIMEOUT_MINUTES,
    **measures: Measure,
) -> SessionUpdate:
    """Compute the sessions that the new ``events`` extend, merge or create.

    Stored sessions are merged like any other span, so each measure's result must also be a valid
    partial aggregate, as with ``min_measure``, ``max_measure``, ``total`` and ``any_event``.

    The maximum session duration is stored as a table property and bounds the lookback window.
    """
    cells = aggregate_time_cells(events, timeout_minutes, **measures).withColumn(
        "is_new", F.lit(True)
    )
    max_duration = table.properties.get("longest_minutes")
    if max_duration is None:
        max_duration = _get_max_duration_minutes(with_duration(table.read()))
    candidates = (
        read_nearby_partitions(
            table,
            "session_start",
            events,
            max_duration + timeout_minutes,
            timeout_minutes,
        )
        .join(events.select("customer_id").distinct(), "customer_id", "left_semi")
        .withColumn("is_new", F.lit(False))
    )
    spans = assign_session_ids(
        candidates.unionByName(cells.select(candidates.columns)), timeout_minutes
    )
    is_affected = F.bool_or("is_new").over(Window.partitionBy(*SESSION_KEY))
    affected_spans = materialize(
        spans.withColumn("is_touched", is_affected).where("is_touched")
    )
    outdated = affected_spans.where(~F.col("is_new"))
    fresh = merge_spans(affected_spans, **measures)
    return SessionUpdate(
        outdated, fresh, max(max_duration, _get_max_duration_minutes(fresh))
    )


def _get_max_duration_minutes(sessions: DataFrame) -> float:
    return sessions.select(F.max("duration_minutes")).first()[0] or 0.0


class SessionTable:
    """Sessions partitioned by start date, with a change log appended on each refresh."""

    def __init__(
        self, spark: SparkSession, folder: str, timeout_minutes: float = TIMEOUT_MINUTES
    ):
        self.timeout_minutes = timeout_minutes
        self.sessions = FolderTable(
            spark, f"{folder}/sessions", SPAN_SCHEMA, date_of("session_start")
        )
        self.changes = FolderTable(
            spark, f"{folder}/session_changes", _CHANGE_LOG_SCHEMA
        )
        self.changes.create()

    def start_from(self, history: DataFrame) -> None:
        """Initialize the session table from ``history`` if it does not exist."""
        if not self.sessions.exists():
            events = (
                identified(history).select("id", "customer_id", "timestamp").distinct()
            )
            self.sessions.replace(session_table(events, self.timeout_minutes))

    @scratch_scope()
    def refresh(self, history: DataFrame, deliveries: DataFrame) -> None:
        """Merge in the events first delivered since the last refresh."""
        (last_batch,) = deliveries.select(F.max("batch_no")).first()
        if last_batch is None or self.sessions.has_reached((last_batch,)):
            return
        valid_df = identified(deliveries).select(
            "id", "batch_no", "delivery_id", "customer_id", "timestamp"
        )
        events = deduplicate_deliveries(
            valid_df, identified(history).select("id").distinct()
        )
        if self.sessions.position:
            events = events.where(F.col("batch_no") > self.sessions.position[0])

        update = plan_update(self.sessions, materialize(events), self.timeout_minutes)
        self.changes.append(update.changes(), (last_batch,))
        update.apply(self.sessions, (last_batch,))
