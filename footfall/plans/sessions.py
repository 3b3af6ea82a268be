"""Sessionization jobs and daily and hourly session metrics."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import timeline, traffic
from footfall.operators.sessions import SESSION_KEY, session_table, sessionize
from footfall.plans import sql
from footfall.plans.inputs import read_history
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import overwrite_table


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a session id to each identified event."""
    return sessionize(read_history(spark, data_dir))


SESSIONIZE_EVENTS_SQL = sql.sessionize_query()


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between each identified event and the customer's previous event."""
    return timeline.event_gaps(read_history(spark, data_dir))


EVENT_GAPS_SQL = f"""
    SELECT id, customer_id, timestamp,
        epoch_us(timestamp)
            - epoch_us(lag(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp, id))
            AS gap_us,
        gap_us / 6e7 AS gap_minutes
    FROM ({sql.HISTORY})
"""


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time, event count and duration of each session."""
    return session_table(read_history(spark, data_dir)).select(
        *SESSION_KEY, "session_start", "session_end", "events", "duration_minutes"
    )


SESSION_DURATIONS_SQL = f"""
    SELECT customer_id, session_id, session_start, session_end, events, duration_minutes
    FROM ({sql.SESSIONS})
"""


def daily_session_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard table of sessions, customers, bounces and conversion by start date."""
    summary = traffic.daily_summary(read_history(spark, data_dir))
    return overwrite_table(
        summary, f"{resolve_output_folder(spark, output_dir)}/daily_summary"
    )


DAILY_SESSION_SUMMARY_SQL = f"""
    SELECT session_start::DATE AS session_date,
        count(*) AS sessions,
        count(DISTINCT customer_id) AS customers,
        count(*) FILTER (session_id = 1) AS new_customers,
        sum(events)::BIGINT AS events,
        count(*) FILTER (ids = 1) AS bounces,
        count(*) FILTER (has_order) AS purchase_sessions,
        purchase_sessions / count(*) AS conversion_rate,
        median(duration_minutes) AS median_minutes
    FROM ({sql.SESSIONS})
    JOIN (
        SELECT customer_id, session_id, count(DISTINCT id) AS ids
        FROM ({sql.sessionize_query()}) GROUP BY ALL
    ) USING (customer_id, session_id)
    GROUP BY session_date
"""


def cross_day_session_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate session minutes to calendar dates without ending sessions at midnight."""
    return traffic.session_minutes_by_date(session_table(read_history(spark, data_dir)))


CROSS_DAY_SESSION_MINUTES_SQL = f"""
    SELECT midnight::DATE AS calendar_date,
        count(*) AS sessions,
        count(*) FILTER (session_start::DATE < midnight::DATE) AS carried_in,
        count(*) FILTER (session_end::DATE > midnight::DATE) AS carried_out,
        sum(epoch_us(least(session_end, midnight + INTERVAL 1 DAY))
            - epoch_us(greatest(session_start, midnight))) / 6e7 AS minutes
    FROM (
        SELECT *,
            unnest(generate_series(session_start::DATE::TIMESTAMP, session_end, INTERVAL 1 DAY))
                AS midnight
        FROM ({sql.SESSIONS})
    )
    GROUP BY midnight
"""


def duration_histogram_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration histograms for sessions with and without an order to compare engagement."""
    return traffic.durations_by_outcome(read_history(spark, data_dir))


DURATION_HISTOGRAM_BY_OUTCOME_SQL = f"WITH sessions AS ({sql.SESSIONS}) " + " UNION ALL ".join(
    f"""
    SELECT {outcome} AS has_order, *,
        n / (SELECT nullif(count(*), 0) FROM sessions WHERE has_order = {outcome}) AS share
    FROM ({sql.histogram_query(f"FROM sessions WHERE has_order = {outcome}", "duration_us")})
    """ for outcome in ("false", "true")
)


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active sessions and peak concurrency per hour, for capacity planning."""
    return traffic.hourly_concurrency(session_table(read_history(spark, data_dir)))


CONCURRENT_SESSIONS_SQL = f"""
    WITH in_hour AS (
        SELECT session_start, session_end,
            unnest(generate_series(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR))
                AS hour_start
        FROM ({sql.SESSIONS})
    ),
    levels AS (
        SELECT hour_start, instant, count(*) AS open_sessions,
            count(*) FILTER (instant BETWEEN session_start AND session_end) AS level
        FROM (
            SELECT DISTINCT hour_start, greatest(session_start, hour_start) AS instant FROM in_hour
        )
        JOIN in_hour USING (hour_start)
        GROUP BY ALL
    )
    SELECT hour_start, open_sessions, level AS peak_sessions, instant AS peak_time
    FROM levels
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY level DESC, instant) = 1
"""
