"""Streaming jobs, run by replaying a dataset with intermediate stops and restarts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.sessions import with_duration
from footfall.plans import sql
from footfall.sources.dataset import read_deliveries, read_log_lines, read_shop_events
from footfall.sources.log_files import LogFolder
from footfall.sources.scratch import resolve_output_folder, create_temporary_folder
from footfall.store.sessions import SPAN_KEY
from footfall.streaming.carts import CartAbandonment
from footfall.streaming.feeds import Deduplication, LogIngest, TrafficMonitor
from footfall.streaming.metrics import LiveOrderMetrics
from footfall.streaming.replay import Job, replay_logs, replay_table
from footfall.streaming.sessions import (
    ClosedSessions,
    LiveSessionDashboard,
    SessionIdAssignment,
    SessionSummaries,
)

_WINDOW_STATE_STORES = 8


def _replay(
    rows: DataFrame, order_col: str, job: Callable[[SparkSession, str], Job]
) -> Job:
    spark = rows.sparkSession
    job_factory = partial(job, spark, resolve_output_folder(spark))
    return replay_table(rows, order_col, create_temporary_folder(spark), job_factory)


def _replay_deliveries(
    spark: SparkSession, data_dir: str, job: Callable[[SparkSession, str], Job]
) -> Job:
    return _replay(read_deliveries(spark, data_dir), "batch_no", job)


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming log files exactly once, splitting clean events from rejected lines."""
    input_folder = LogFolder(spark, create_temporary_folder(spark))
    job_factory = partial(LogIngest, spark, resolve_output_folder(spark))
    return replay_logs(
        read_log_lines(spark, data_dir), input_folder, job_factory
    ).events.read()


STREAM_INGEST_LINES_SQL = f"SELECT {sql.CLEAN_COLUMNS} FROM ({sql.VALID_LINES})"


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream by event id, keeping the first delivery."""
    events = _replay_deliveries(spark, data_dir, Deduplication).events.read()
    return events.select(
        "id", "delivery_id", "batch_no", "event_type", "timestamp", "customer_id", "ip"
    )


STREAM_DEDUPLICATE_EVENTS_SQL = """
    SELECT id, delivery_id, batch_no, event_type, timestamp, customer_id, ip
    FROM event_batches WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, delivery_id) = 1
"""


def stream_session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a session table from events in arrival order, with no lateness limit."""
    job = _replay(read_shop_events(spark, data_dir), "id", SessionSummaries)
    return with_duration(job.sessions.read()).select(
        *SPAN_KEY, "session_end", "events", "duration_minutes", "has_order"
    )


STREAM_SESSION_SUMMARIES_SQL = f"""
    SELECT customer_id, session_start, session_end, events, duration_minutes, has_order
    FROM ({sql.SESSIONS})
"""


def stream_live_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, flagging those still open (and so provisional) as of the last delivery."""
    job = _replay_deliveries(spark, data_dir, LiveSessionDashboard)
    open_sessions = job.open_sessions.read().select(
        *SPAN_KEY, F.lit(True).alias("is_open")
    )
    as_of = job.last_heard.read().select(F.max("feed_time")).scalar()
    sessions = with_duration(job.sessions.read()).join(
        open_sessions, list(SPAN_KEY), "left"
    )
    return sessions.fillna(False, "is_open").select(
        *SPAN_KEY,
        "session_end",
        "events",
        "duration_minutes",
        "is_open",
        as_of.alias("as_of"),
    )


STREAM_LIVE_OPEN_SESSIONS_SQL = f"""
    SELECT customer_id, session_start, session_end, events, duration_minutes,
        session_end + INTERVAL 8 MINUTE >= as_of AS is_open, as_of
    FROM (
        SELECT *, (SELECT max(received_at) FROM event_batches) AS as_of
        FROM ({sql.sessions_query(sql.sessionize_query(sql.DELIVERED_EVENTS))})
    )
"""


def stream_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an immutable session id to each streamed event; late events get a null session id."""
    return _replay_deliveries(spark, data_dir, SessionIdAssignment).events.read()


_EARLIER_BATCHES = "ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
STREAM_SESSION_IDS_SQL = f"""
    WITH marked AS (
        SELECT delivery_id, customer_id, timestamp, coalesce(
            timestamp < max(timestamp) OVER (PARTITION BY customer_id {_EARLIER_BATCHES}), false
        ) AS is_late
        FROM ({sql.DELIVERED_EVENTS})
    )
    SELECT * FROM ({sql.sessionize_query("FROM marked WHERE NOT is_late")})
    UNION ALL SELECT *, NULL FROM marked WHERE is_late
"""


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each session once it is final, excluding events behind the one-hour watermark."""
    return _replay_deliveries(spark, data_dir, ClosedSessions).closed.read()


_ON_TIME = f"""
    {sql.DELIVERED_EVENTS}
    QUALIFY coalesce(timestamp >= max(timestamp) OVER ({_EARLIER_BATCHES}) - INTERVAL 1 HOUR, true)
"""
STREAM_CLOSED_SESSIONS_SQL = f"""
    SELECT customer_id, session_start, session_end, events
    FROM ({sql.sessions_query(sql.sessionize_query(_ON_TIME))})
    QUALIFY session_end + INTERVAL 8 MINUTE < max(session_end) OVER () - INTERVAL 1 HOUR
"""


def stream_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the order metrics after each batch and return the log of published values."""
    job_factory = partial(LiveOrderMetrics, history=read_shop_events(spark, data_dir))
    return _replay_deliveries(spark, data_dir, job_factory).log.read()


_BATCHES = "SELECT DISTINCT batch_no AS up_to FROM event_batches"
_KNOWN_AT_BATCH = f"""
    FROM ({_BATCHES}) JOIN ({sql.HISTORY} UNION ALL BY NAME {sql.DELIVERED_EVENTS})
        ON batch_no IS NULL OR batch_no <= up_to
"""
_SESSIONS_AT_BATCH = sql.sessions_query(
    sql.sessionize_query(_KNOWN_AT_BATCH, keys="up_to, customer_id"),
    "up_to, customer_id",
)
STREAM_ORDER_METRICS_SQL = f"""
    SELECT up_to AS batch_no, coalesce(qualifying_sessions, 0) AS qualifying_sessions, {sql.MEDIAN_COLUMNS}
    FROM ({_BATCHES})
    LEFT JOIN ({sql.order_metrics_query(_SESSIONS_AT_BATCH, "up_to")}) ON cohort = up_to
"""


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events, identified events, searches and orders over a one-hour sliding window."""
    stream_spark = spark.newSession()
    stream_spark.conf.set("spark.sql.shuffle.partitions", _WINDOW_STATE_STORES)
    job_factory = partial(TrafficMonitor, spark, resolve_output_folder(spark))
    deliveries = read_deliveries(stream_spark, data_dir)
    return replay_table(
        deliveries, "batch_no", create_temporary_folder(spark), job_factory
    ).windows.read()


STREAM_TRAFFIC_WINDOWS_SQL = """
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events,
        count(*) FILTER (customer_id IS NOT NULL AND ip IS NOT NULL) AS identified_events,
        count(*) FILTER (event_type = 'search') AS searches,
        count(*) FILTER (event_type = 'placed_order') AS order_events
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
        FROM event_batches WHERE timestamp IS NOT NULL
    )
    GROUP BY window_start
"""


def stream_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart additions with no order from the same customer in the next 30 minutes."""
    return _replay_deliveries(spark, data_dir, CartAbandonment).abandoned()


STREAM_CART_ABANDONMENT_SQL = f"""
    SELECT delivery_id, customer_id, product, timestamp AS added_at
    FROM ({sql.DELIVERED_EVENTS}) added
    WHERE event_type = 'add_product_to_cart' AND NOT EXISTS (
        FROM ({sql.DELIVERED_EVENTS}) bought
        WHERE bought.event_type = 'placed_order' AND bought.customer_id = added.customer_id
            AND bought.timestamp BETWEEN added.timestamp AND added.timestamp + INTERVAL 30 MINUTE
    )
"""
