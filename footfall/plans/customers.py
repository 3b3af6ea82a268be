"""Customer jobs: profiles, retention, activity and sign-up conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import customers
from footfall.plans import sql
from footfall.plans.inputs import read_history


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with recency, frequency, time spent, devices and orders."""
    return customers.build_customer_profiles(read_history(spark, data_dir))


CUSTOMER_PROFILES_SQL = f"""
    SELECT customer_id, first_seen, last_seen, events, sessions, active_days, total_minutes,
        median_minutes, devices, order_count, first_order_time,
        (max(last_seen::DATE) OVER () - last_seen::DATE)::INTEGER AS idle_days
    FROM (
        SELECT customer_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
            count(*) AS events, count(DISTINCT timestamp::DATE) AS active_days,
            count(DISTINCT user_agent) AS devices,
            count(DISTINCT id) FILTER (event_type = 'placed_order') AS order_count,
            min(timestamp) FILTER (event_type = 'placed_order') AS first_order_time
        FROM ({sql.HISTORY}) GROUP BY customer_id
    )
    JOIN (
        SELECT customer_id, count(*) AS sessions, sum(duration_minutes) AS total_minutes,
            median(duration_minutes) AS median_minutes
        FROM ({sql.SESSIONS}) GROUP BY customer_id
    ) USING (customer_id)
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active and purchasing customers of each weekly cohort by week offset."""
    return customers.cohort_retention(read_history(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
    WITH dated AS (
        SELECT *, date_trunc('week', session_start)::DATE AS week,
            min(date_trunc('week', session_start)::DATE) OVER (PARTITION BY customer_id)
                AS cohort_week
        FROM ({sql.SESSIONS})
    )
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT customer_id) FILTER (has_order) AS buying_customers,
        active_customers / cohort_size AS retention
    FROM dated
    JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
        USING (cohort_week)
    GROUP BY cohort_week, week, cohort_size
"""


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active customer counts and stickiness (1-day / 28-day)."""
    active = customers.count_rolling_active_customers(read_history(spark, data_dir))
    return active.withColumn("stickiness", F.col("active_1d") / F.col("active_28d"))


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
    WITH active AS (SELECT DISTINCT customer_id, timestamp::DATE AS day FROM ({sql.HISTORY}))
    SELECT activity_date,
        count(DISTINCT customer_id) FILTER (day = activity_date) AS active_1d,
        count(DISTINCT customer_id) FILTER (day > activity_date - 7) AS active_7d,
        count(DISTINCT customer_id) AS active_28d,
        active_1d / active_28d AS stickiness
    FROM (SELECT DISTINCT day AS activity_date FROM active)
    JOIN active ON day BETWEEN activity_date - 27 AND activity_date
    GROUP BY activity_date
"""


def signup_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversions and the median hours and visits to first order by sign-up week."""
    return customers.signup_conversion(read_history(spark, data_dir))


SIGNUP_TO_FIRST_ORDER_SQL = f"""
    WITH numbered AS ({sql.sessionize_query()}),
    signups AS (
        SELECT customer_id, min(timestamp) AS signed_up, min(session_id) AS signup_session
        FROM numbered WHERE event_type = 'sign_up_success' GROUP BY customer_id
    ),
    accounts AS (
        SELECT signed_up, (epoch_us(min(timestamp)) - epoch_us(signed_up)) / 36e8 AS hours,
            min(session_id) - signup_session + 1 AS visits
        FROM signups LEFT JOIN numbered ON numbered.customer_id = signups.customer_id
            AND event_type = 'placed_order' AND timestamp >= signed_up
        GROUP BY signups.customer_id, signed_up, signup_session
    )
    SELECT date_trunc('week', signed_up)::DATE AS signup_week, count(*) AS signups,
        count(hours) AS converted, median(hours) AS median_hours, median(visits) AS median_visits
    FROM accounts GROUP BY signup_week
"""
