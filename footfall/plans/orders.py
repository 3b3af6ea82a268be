"""Metrics on customer activity leading up to an order."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import order_metrics as metrics
from footfall.operators.sessions import SESSION_KEY
from footfall.plans import sql
from footfall.plans.inputs import read_history
from footfall.sources.dataset import read_shop_events, read_tracker_events
from footfall.sources.scratch import resolve_output_folder
from footfall.store.events import to_storage_format
from footfall.store.warehouse import Warehouse
from footfall.vocabulary import (
    CANDIDATE_TIMEOUTS,
    CUSTOMARY_TIMEOUTS,
    MEDIAN_MINUTES,
    MEDIAN_VISITS,
    TIMEOUT_MINUTES,
)


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.order_sessions(read_history(spark, data_dir))


_BUYER_SESSIONS = f"""
    SELECT *, min(order_time) OVER (PARTITION BY customer_id) AS first_order_time
    FROM ({sql.SESSIONS})
    QUALIFY first_order_time IS NOT NULL
"""


def order_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the sessionized history, then publish the two order metrics from the stored table."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.events.store(to_storage_format(read_shop_events(spark, data_dir)))
    return warehouse.report().select(MEDIAN_VISITS, MEDIAN_MINUTES)


ORDER_METRICS_REPORT_SQL = f"""
    SELECT {sql.MEDIAN_COLUMNS}
    FROM {sql.SINGLE_COHORT} LEFT JOIN ({sql.order_metrics_query(sql.SESSIONS)}) USING (cohort)
"""


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order events for identified customers.

    The event type must match exactly, including case and whitespace.
    """
    return metrics.filter_order_events(read_history(spark, data_dir)).select(
        "id", "customer_id", "timestamp"
    )


ORDER_EVENTS_SQL = f"""
    SELECT id, customer_id, timestamp FROM ({sql.HISTORY}) WHERE event_type = 'placed_order'
"""


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each buyer's first order."""
    return metrics.get_first_order_times(read_history(spark, data_dir))


FIRST_ORDERS_SQL = f"""
    SELECT customer_id, min(timestamp) AS first_order_time
    FROM ({ORDER_EVENTS_SQL}) GROUP BY customer_id
"""


def sessions_before_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions used in the order metrics: those that start before the first order."""
    return metrics.sessions_before_first_order(_sessions(spark, data_dir)).select(
        *SESSION_KEY,
        "session_start",
        "duration_minutes",
        "first_order_time",
        "holds_order",
    )


SESSIONS_BEFORE_FIRST_ORDER_SQL = f"""
    SELECT customer_id, session_id, session_start, duration_minutes, first_order_time,
        has_order AS holds_order
    FROM ({_BUYER_SESSIONS}) WHERE session_start < first_order_time
"""


def visits_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first order time and the number of sessions that started before it.

    Buyers with no such sessions are omitted.
    """
    return metrics.visits_before_order(_sessions(spark, data_dir))


VISITS_BEFORE_ORDER_SQL = f"""
    SELECT customer_id, first_order_time, count(*) AS session_count
    FROM ({SESSIONS_BEFORE_FIRST_ORDER_SQL}) GROUP BY ALL
"""


def median_visits_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median number of sessions that buyers start before their first order."""
    return metrics.median_visits_before_order(_sessions(spark, data_dir))


MEDIAN_VISITS_BEFORE_ORDER_SQL = f"""
    SELECT median(session_count) AS median_visits_before_order FROM ({VISITS_BEFORE_ORDER_SQL})
"""


def median_duration_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median duration in minutes of sessions that start before the first order."""
    return metrics.median_duration_before_order(_sessions(spark, data_dir))


MEDIAN_DURATION_BEFORE_ORDER_SQL = f"""
    SELECT median(duration_minutes) AS median_session_duration_minutes_before_order
    FROM ({SESSIONS_BEFORE_FIRST_ORDER_SQL})
"""


def order_metrics_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order metrics and supporting counts from the history without writing tables."""
    return metrics.order_metrics(_sessions(spark, data_dir)).select(
        "sessions", "customers", "qualifying_sessions", MEDIAN_VISITS, MEDIAN_MINUTES
    )


ORDER_METRICS_DIRECT_SQL = f"""
    SELECT coalesce(sessions, 0) AS sessions, coalesce(customers, 0) AS customers,
        coalesce(qualifying_sessions, 0) AS qualifying_sessions, {sql.MEDIAN_COLUMNS}
    FROM {sql.SINGLE_COHORT} LEFT JOIN ({sql.order_metrics_query(sql.SESSIONS)}) USING (cohort)
"""


def _metrics_by_timeout_sql(events: str, timeouts: str) -> str:
    keys = "customer_id, timeout_minutes"
    exploded_events = f"SELECT *, unnest({timeouts}) AS timeout_minutes FROM ({events})"
    sessions = sql.sessions_query(
        sql.sessionize_query(exploded_events, "timeout_minutes", keys), keys
    )
    return f"""
        SELECT cohort AS timeout_minutes, coalesce(sessions, 0) AS sessions,
            coalesce(customers, 0) AS customers,
            coalesce(qualifying_sessions, 0) AS qualifying_sessions, {sql.MEDIAN_COLUMNS}
        FROM (SELECT unnest({timeouts}) AS cohort)
        LEFT JOIN ({sql.order_metrics_query(sessions, "timeout_minutes")}) USING (cohort)
    """


def order_metrics_by_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order metrics at the candidate and customary timeouts as a sensitivity check."""
    timeouts = CANDIDATE_TIMEOUTS + CUSTOMARY_TIMEOUTS
    return metrics.order_metrics_by_timeout(
        read_history(spark, data_dir), timeouts
    ).select(
        "timeout_minutes",
        "customers",
        "qualifying_sessions",
        MEDIAN_VISITS,
        MEDIAN_MINUTES,
    )


ORDER_METRICS_BY_TIMEOUT_SQL = f"""
    SELECT * EXCLUDE (sessions)
    FROM ({_metrics_by_timeout_sql(sql.HISTORY, "[5, 6, 7, 8, 9, 10, 15, 30, 60]")})
"""


def order_metrics_other_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order metrics for the second tracker.

    Its events are sparse, so a 12-hour timeout is evaluated alongside the default.
    """
    return metrics.order_metrics_by_timeout(
        read_tracker_events(spark, data_dir),
        timeouts=(TIMEOUT_MINUTES, 720),
        key="user_id",
        ts="ts",
        order_event="purchase",
    ).select(
        "timeout_minutes",
        "sessions",
        "qualifying_sessions",
        MEDIAN_VISITS,
        MEDIAN_MINUTES,
    )


_TRACKER_EVENTS = """
    SELECT user_id AS customer_id, ts AS timestamp,
        CASE WHEN event_type = 'purchase' THEN 'placed_order' END AS event_type
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
"""
ORDER_METRICS_OTHER_SOURCE_SQL = f"""
    SELECT * EXCLUDE (customers) FROM ({_metrics_by_timeout_sql(_TRACKER_EVENTS, "[8, 720]")})
"""


def order_metrics_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order metrics per cohort, grouping buyers by the week of their first order."""
    return metrics.order_metrics_by_week(_sessions(spark, data_dir)).select(
        "order_week", "buyers", MEDIAN_VISITS, MEDIAN_MINUTES
    )


_ORDER_WEEK = "date_trunc('week', first_order_time)::DATE"
ORDER_METRICS_BY_WEEK_SQL = f"""
    SELECT cohort AS order_week, buyers, {sql.MEDIAN_COLUMNS}
    FROM (SELECT {_ORDER_WEEK} AS cohort, count(*) AS buyers FROM ({FIRST_ORDERS_SQL}) GROUP BY ALL)
    JOIN ({sql.order_metrics_query(_BUYER_SESSIONS, _ORDER_WEEK)}) USING (cohort)
"""


def prior_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order metrics as commonly defined, excluding the purchase session itself."""
    return metrics.prior_session_metrics(_sessions(spark, data_dir))


PRIOR_SESSION_METRICS_SQL = f"""
    WITH marked AS (SELECT *, session_end < first_order_time AS is_prior FROM ({_BUYER_SESSIONS}))
    SELECT count(*) AS buyers,
        coalesce(sum(visits), 0)::BIGINT AS prior_sessions,
        median(visits) AS median_visits_before_order,
        (SELECT median(duration_minutes) FROM marked WHERE is_prior)
            AS median_session_duration_minutes_before_order
    FROM (SELECT count(*) FILTER (is_prior) AS visits FROM marked GROUP BY customer_id)
"""


def visits_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase session, count the sessions without an order since the previous purchase."""
    return metrics.visits_between_orders(_sessions(spark, data_dir))


VISITS_BETWEEN_ORDERS_SQL = f"""
    SELECT customer_id, max(session_id) AS session_id, purchase_no, count(*) - 1 AS visits_before
    FROM (
        SELECT *, 1 + count(order_time) OVER (PARTITION BY customer_id ORDER BY session_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS purchase_no
        FROM ({sql.SESSIONS})
    )
    GROUP BY customer_id, purchase_no HAVING bool_or(has_order)
"""


def time_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's total session minutes before the first order, and the overall median."""
    return metrics.time_before_order(_sessions(spark, data_dir))


TIME_BEFORE_ORDER_SQL = f"""
    SELECT *, median(minutes_before_order) OVER () AS median_minutes
    FROM (
        SELECT customer_id, first_order_time,
            sum(epoch_us(least(session_end, first_order_time))
                - epoch_us(least(session_start, first_order_time))) / 6e7 AS minutes_before_order
        FROM ({_BUYER_SESSIONS}) GROUP BY ALL
    )
"""


def conversion_by_visit_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-order conversion rate by visit number, including non-buyers."""
    return metrics.conversion_by_visit_number(_sessions(spark, data_dir))


CONVERSION_BY_VISIT_NUMBER_SQL = f"""
    WITH endings AS (
        SELECT bool_or(has_order) AS bought,
            coalesce(min(session_id) FILTER (has_order), max(session_id)) AS last_visit
        FROM ({sql.SESSIONS}) GROUP BY customer_id
    )
    SELECT *, 1 - product(1 - order_rate) OVER (ORDER BY visit_no) AS cumulative_rate
    FROM (
        SELECT visit_no, count(*) AS at_risk,
            count(*) FILTER (bought AND visit_no = last_visit) AS first_orders,
            first_orders / at_risk AS order_rate
        FROM (SELECT *, unnest(generate_series(1, last_visit)) AS visit_no FROM endings)
        GROUP BY visit_no
    )
"""
