"""Streaming sessionization jobs with different guarantees for late events."""

import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.time import (
    date_of,
    micros_between,
    minutes_interval,
    minutes_to_micros,
    time_literal,
)
from footfall.operators.cleaning import identified
from footfall.operators.measures import contains_order
from footfall.operators.sessions import (
    CELL_COLUMN,
    idle_gap_micros,
    join_cell_labels,
    merge_spans,
    assign_session_ids,
    span_window,
    aggregate_time_cells,
    with_duration,
)
from footfall.schema import DELIVERIES_SCHEMA
from footfall.sources.literals import create_literal_df
from footfall.sources.scratch import materialize
from footfall.sources.tables import Position
from footfall.store.customer_table import APPENDS_PER_FOLD
from footfall.store.sessions import SPAN_SCHEMA, plan_update
from footfall.streaming.job import DeliveryJob, StreamJob
from footfall.vocabulary import TIMEOUT_MINUTES


class SessionSummaries(StreamJob):
    """Keeps ``sessions`` equal to the batch result; late events extend and merge stored sessions."""

    def __init__(
        self, spark: SparkSession, folder: str, timeout_minutes: float = TIMEOUT_MINUTES
    ):
        super().__init__(spark, folder)
        self.timeout_minutes = timeout_minutes
        self.sessions = self.open_table(
            "sessions", f"{SPAN_SCHEMA}, has_order boolean", date_of("session_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("customer_id", "ip", "timestamp", "event_type")

    def process(self, batch_df: DataFrame, position: Position) -> None:
        events = identified(batch_df)
        update = plan_update(
            self.sessions, events, self.timeout_minutes, has_order=contains_order()
        )
        update.apply(self.sessions, position)


class LiveSessionDashboard(SessionSummaries):
    """Also maintains ``open_sessions``, a snapshot of the sessions active at ``as_of``.

    ``as_of`` is the feed's latest ``received_at``. While the feed is idle it advances with
    ``wall_clock``, so inactive sessions still time out; a watermark would stall without new data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout_minutes: float = TIMEOUT_MINUTES,
        wall_clock: Callable[[], float] = time.time,
    ):
        super().__init__(spark, folder, timeout_minutes)
        self.wall_clock = wall_clock
        self.last_heard = self.open_table(
            "last_heard", "feed_time timestamp_ntz, wall_time double"
        )
        self.open_sessions = self.open_table(
            "open_sessions",
            f"{SPAN_SCHEMA}, duration_minutes double, as_of timestamp_ntz",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "customer_id", "ip", "timestamp", "event_type", "received_at"
        )

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with an added heartbeat stream so every trigger runs a micro-batch."""
        heartbeat = (
            self.spark.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
            .select()
        )
        return super().start(
            stream.unionByName(heartbeat, allowMissingColumns=True), interval
        )

    def process(self, batch_df: DataFrame, position: Position) -> None:
        (max_received_at,) = batch_df.select(F.max("received_at")).first()
        if max_received_at is None:
            self.close_idle()
            return
        super().process(batch_df, position)
        as_of = max(
            [
                max_received_at,
                *(row.feed_time for row in self.last_heard.read().collect()),
            ]
        )
        schema_ddl = self.last_heard.schema.toDDL()
        self.last_heard.replace(
            create_literal_df(self.spark, [(as_of, self.wall_clock())], schema_ddl)
        )
        self._show(as_of)

    def close_idle(self) -> None:
        """Advance the snapshot by the wall-clock time elapsed since data was last received."""
        for feed_time, wall_time in self.last_heard.read().collect():
            self._show(feed_time + timedelta(seconds=self.wall_clock() - wall_time))

    def _show(self, as_of: datetime) -> None:
        idle_cutoff = time_literal(as_of) - minutes_interval(self.timeout_minutes)
        active_df = with_duration(
            self.sessions.read().where(F.col("session_end") >= idle_cutoff)
        )
        self.open_sessions.replace(active_df.withColumn("as_of", time_literal(as_of)))


class SessionIdAssignment(DeliveryJob):
    """Appends ``events`` with immutable session ids.

    An event older than its customer's latest event from earlier deliveries could change ids that
    are already written, so it is flagged ``is_late`` and gets a null session id.

    The state is each customer's latest event time and session id. Neither ever decreases, so a
    delivery just appends its own customers' state to ``customers``, and the table is periodically
    compacted to one row per customer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout_minutes: float = TIMEOUT_MINUTES
    ):
        super().__init__(spark, folder)
        self.timeout_minutes = timeout_minutes
        self.events = self.open_table(
            "numbered_events",
            """delivery_id bigint, customer_id bigint, timestamp timestamp_ntz,
            is_late boolean, session_id bigint""",
        )
        self.customers = self.open_table(
            "customers",
            "customer_id bigint, last_time timestamp_ntz, last_session bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return identified(stream).select(
            "batch_no", "delivery_id", "customer_id", "timestamp"
        )

    def process_delivery(
        self, delivery_df: DataFrame, batch_no: int, position: Position
    ) -> None:
        customer_ids = delivery_df.select("customer_id").distinct()
        previous_state = _get_latest_customer_state(
            self.customers.read().join(customer_ids, "customer_id", "left_semi")
        )
        # Late events precede ``last_time``, so they neither start a session nor bridge a gap.
        idle_us = F.least(
            idle_gap_micros(), micros_between("last_time", "session_start")
        )
        is_new_session = F.coalesce(
            F.col("idle_us") > minutes_to_micros(self.timeout_minutes), F.lit(True)
        )
        session_id = F.zeroifnull("last_session") + F.count_if(is_new_session).over(
            span_window()
        )
        cells = materialize(
            aggregate_time_cells(delivery_df, self.timeout_minutes)
            .join(previous_state, "customer_id", "left")
            .withColumn("idle_us", idle_us)
            .withColumn("session_id", session_id)
            .select(
                "customer_id",
                CELL_COLUMN,
                "events",
                "session_end",
                "last_time",
                "session_id",
            )
        )

        is_late = F.coalesce(F.col("timestamp") < F.col("last_time"), F.lit(False))
        sessionized_events = join_cell_labels(
            delivery_df, cells, self.timeout_minutes
        ).withColumns(
            {"is_late": is_late, "session_id": F.when(~is_late, F.col("session_id"))}
        )
        self.events.append(sessionized_events, position)
        state_updates = cells.select("customer_id", "session_end", "session_id").toDF(
            *previous_state.columns
        )
        self.customers.append(_get_latest_customer_state(state_updates), position)
        if len(self.customers.folders()) > APPENDS_PER_FOLD:
            self.customers.replace(_get_latest_customer_state(self.customers.read()))


def _get_latest_customer_state(state_df: DataFrame) -> DataFrame:
    return state_df.groupBy("customer_id").agg(
        F.max("last_time").alias("last_time"),
        F.max("last_session").alias("last_session"),
    )


class ClosedSessions(DeliveryJob):
    """Appends each session to ``closed`` once on-time events can no longer change it.

    The watermark (``horizon``) is the maximum event time minus ``lateness_minutes``. Events older
    than the previous delivery's watermark go to ``late_events`` and are not sessionized. The
    session with the maximum event time is always still in ``open``, so the watermark can be
    derived from that table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout_minutes: float = TIMEOUT_MINUTES,
        lateness_minutes: float = 60,
    ):
        super().__init__(spark, folder)
        self.timeout_minutes = timeout_minutes
        self.horizon = F.max("session_end") - minutes_interval(lateness_minutes)
        self.late_events = self.open_table("late_events", DELIVERIES_SCHEMA)
        self.closed = self.open_table("closed_sessions", SPAN_SCHEMA)
        self.open = self.open_table("open_sessions", SPAN_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return identified(stream)

    def process_delivery(
        self, delivery_df: DataFrame, batch_no: int, position: Position
    ) -> None:
        open_sessions = self.open.read()
        previous_watermark = open_sessions.select(self.horizon).scalar()
        is_late = F.coalesce(F.col("timestamp") < previous_watermark, F.lit(False))
        self.late_events.append(delivery_df.where(is_late), position)

        cells = aggregate_time_cells(
            delivery_df.where(~is_late), self.timeout_minutes
        ).select(open_sessions.columns)
        spans = assign_session_ids(open_sessions.union(cells), self.timeout_minutes)
        sessions = materialize(merge_spans(spans))
        expires_at = F.col("session_end") + minutes_interval(self.timeout_minutes)
        is_closed = expires_at < sessions.select(self.horizon).scalar()
        self.closed.append(sessions.where(is_closed), position)
        self.open.replace(sessions.where(~is_closed), position=position)
