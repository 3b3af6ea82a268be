"""Table maintenance jobs that handle late-arriving, duplicate and corrected events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import date_of
from footfall.operators.order_metrics import stored_order_sessions
from footfall.operators.sessions import SESSION_KEY
from footfall.plans import sql
from footfall.plans.inputs import build_stored_history
from footfall.schema import EVENTS_TABLE
from footfall.sources.dataset import read_deliveries, read_shop_events
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import overwrite_table
from footfall.store.current import CurrentEvents
from footfall.store.deliveries import merge_delivery, withdraw
from footfall.store.event_table import EventTable
from footfall.store.events import (
    iter_batches,
    renumber_sessions,
    build_session_id_map,
    to_storage_format,
)
from footfall.store.retention import expire_sessions
from footfall.store.sessions import SessionTable

FILE_BYTES = 256 * 2**20
RETENTION_CUTOFF = datetime(2025, 3, 3)


def _build_merged_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> EventTable:
    table = EventTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/{EVENTS_TABLE}"
    )
    if not table.exists():
        table.store(build_stored_history(spark, data_dir))
    for _, delivery in iter_batches(read_deliveries(spark, data_dir)):
        merge_delivery(table, delivery)
    return table


def incremental_session_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge delivery batches into the events table, renumbering sessions as needed."""
    return _build_merged_table(spark, data_dir, output_dir).read()


INCREMENTAL_SESSION_MERGE_SQL = f"""
    SELECT {sql.STORED_COLUMNS} FROM ({sql.sessionize_query(sql.HISTORY_AND_FIRST_DELIVERIES)})
"""


def withdraw_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batch_no: int = 3
) -> DataFrame:
    """Merge all delivery batches, then roll back ``batch_no`` and return the affected events."""
    changes = withdraw(_build_merged_table(spark, data_dir, output_dir), batch_no)
    customer_id_columns = ("old_customer_id", "new_customer_id")
    return changes.withColumns(
        {name: F.col(name).cast("bigint") for name in customer_id_columns}
    )


WITHDRAW_DELIVERY_SQL = f"""
    SELECT id,
        CASE WHEN earlier.batch_no IS DISTINCT FROM 3 THEN 'renumbered'
            WHEN later.session_id IS NULL THEN 'removed' ELSE 'replaced' END AS change,
        earlier.customer_id AS old_customer_id, earlier.session_id AS old_session_id,
        later.customer_id AS new_customer_id, later.session_id AS new_session_id
    FROM ({sql.sessionize_query(sql.HISTORY_AND_FIRST_DELIVERIES)}) earlier
    LEFT JOIN ({sql.sessionize_query(sql.history_and_first_deliveries("batch_no <> 3"))}) later USING (id)
    WHERE earlier.batch_no = 3 OR earlier.session_id <> later.session_id
"""


def compact_events_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Merge all delivery batches, then compact small files and vacuum superseded ones.

    Returns daily totals of the compacted table, for verifying that the data is unchanged.
    """
    table = _build_merged_table(spark, data_dir, output_dir)
    files_before = table.count_files()
    table.compact(file_bytes)
    table.vacuum()
    sessions = (
        table.read()
        .groupBy(date_of("timestamp").alias("event_date"), *SESSION_KEY)
        .count()
    )
    return sessions.groupBy("event_date").agg(
        F.sum("count").alias("events"),
        F.count_distinct("customer_id").alias("customers"),
        F.count("*").alias("sessions"),
        F.sum(F.col("session_id") * F.col("count")).alias("session_id_sum"),
        F.lit(files_before).cast("bigint").alias("files_before"),
        F.lit(table.count_files()).cast("bigint").alias("files_after"),
    )


def expire_old_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Store the history and replace sessions that ended before the cutoff with summaries.

    Returns both expired and retained sessions.
    """
    table = EventTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/{EVENTS_TABLE}"
    )
    if not table.exists():
        table.store(build_stored_history(spark, data_dir))
    expire_sessions(table, cutoff)
    expired_sessions = table.expired.read().withColumn("expired", F.lit(True))
    retained_sessions = stored_order_sessions(table.read()).withColumn(
        "expired", F.lit(False)
    )
    stored_events = (
        F.when(F.col("expired"), 0).otherwise(F.col("events")).alias("stored_events")
    )
    sessions = expired_sessions.union(
        retained_sessions.select(expired_sessions.columns)
    )
    return sessions.withColumn(
        "customer_id", F.col("customer_id").cast("bigint")
    ).select(
        *SESSION_KEY,
        "expired",
        stored_events,
        "session_start",
        "session_end",
        "events",
        "order_time",
    )


EXPIRE_OLD_EVENTS_SQL = f"""
    SELECT customer_id, session_id,
        session_end < TIMESTAMP '2025-03-03' AS expired,
        CASE WHEN expired THEN 0 ELSE events END AS stored_events,
        session_start, session_end, events, order_time
    FROM ({sql.sessions_query(sql.sessionize_query(sql.DISTINCT_HISTORY))})
"""


def upsert_resent_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivery batches in order and return the latest version of each identified event."""
    current = CurrentEvents(spark, resolve_output_folder(spark, output_dir))
    current.start_from(read_shop_events(spark, data_dir))
    for batch_no, delivery in iter_batches(read_deliveries(spark, data_dir)):
        current.apply(batch_no, delivery)
    return current.events.read()


UPSERT_RESENT_EVENTS_SQL = f"""
    SELECT id, event_type, timestamp, customer_id, user_agent, ip, query, page, referrer,
        batch_no AS last_batch_no
    FROM (
        FROM (SELECT *, 0 AS batch_no FROM shop_events UNION ALL BY NAME FROM event_batches)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, delivery_id DESC) = 1
    )
    WHERE id IS NOT NULL AND {sql.IDENTIFIED_FILTER}
"""


def refresh_session_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the session table with the delivery batches and return the change records."""
    table = SessionTable(spark, resolve_output_folder(spark, output_dir))
    history = read_shop_events(spark, data_dir)
    table.start_from(history)
    table.refresh(history, read_deliveries(spark, data_dir))
    return table.changes.read()


REFRESH_SESSION_TABLE_SQL = f"""
    SELECT customer_id, session_start,
        CASE WHEN earlier.events IS NULL THEN 'insert' WHEN later.events IS NULL THEN 'delete'
            ELSE 'update' END AS change,
        earlier.session_end AS old_end, earlier.events AS old_events,
        later.session_end AS new_end, later.events AS new_events
    FROM ({sql.sessions_query(sql.sessionize_query(sql.DISTINCT_HISTORY))}) earlier
    FULL JOIN ({sql.sessions_query(sql.sessionize_query(sql.HISTORY_AND_FIRST_DELIVERIES))}) later
        USING (customer_id, session_start)
    WHERE old_end IS DISTINCT FROM new_end OR old_events IS DISTINCT FROM new_events
"""


def change_timeout_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeout_minutes: float = 30,
) -> DataFrame:
    """Backfill stored sessions with a longer timeout and return the old-to-new session ID map."""
    folder = resolve_output_folder(spark, output_dir)
    table = EventTable(spark, f"{folder}/{EVENTS_TABLE}")
    table.store(to_storage_format(read_shop_events(spark, data_dir)))
    id_map = overwrite_table(
        build_session_id_map(table.read(), timeout_minutes), f"{folder}/session_id_map"
    )
    renumber_sessions(table, timeout_minutes)
    return id_map.withColumn("customer_id", F.col("customer_id").cast("bigint"))


_OLD_IDS = (
    f"SELECT * RENAME (session_id AS old_session_id) FROM ({sql.sessionize_query()})"
)
CHANGE_TIMEOUT_BACKFILL_SQL = f"""
    SELECT customer_id, old_session_id, session_id AS new_session_id, count(*) AS events,
        count(*) OVER (PARTITION BY customer_id, session_id) AS merged_sessions
    FROM ({sql.sessionize_query(_OLD_IDS, minutes=30)})
    GROUP BY customer_id, old_session_id, session_id
"""
