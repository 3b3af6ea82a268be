"""Customer analytics: profiles, cohort retention, active customers and sign-up conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import is_event_type
from footfall.functions.time import (
    MICROS_PER_HOUR,
    as_minutes,
    date_of,
    micros_between,
    week_of,
)
from footfall.operators.joins import lookup
from footfall.operators.measures import earliest_order_time, contains_order
from footfall.operators.percentiles import median, summarize
from footfall.operators.sessions import session_table, sessionize
from footfall.vocabulary import ORDER, SIGN_UP, TIMEOUT_MINUTES


def build_customer_profiles(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Compute recency, frequency, session time, device count and order count per customer."""
    # The built-in median is safe here: the date range bounds the sessions per customer.
    session_stats = (
        session_table(events, timeout_minutes, order_time=earliest_order_time())
        .groupBy("customer_id")
        .agg(
            F.min("session_start").alias("first_seen"),
            F.max("session_end").alias("last_seen"),
            F.sum("events").alias("events"),
            F.count("*").alias("sessions"),
            as_minutes(F.sum("duration_us")).alias("total_minutes"),
            as_minutes(F.median("duration_us")).alias("median_minutes"),
            F.min("order_time").alias("first_order_time"),
        )
    )
    distinct_counts = events.groupBy("customer_id").agg(
        F.count_distinct(date_of("timestamp")).alias("active_days"),
        F.count_distinct("user_agent").alias("devices"),
        F.count_distinct(F.when(is_event_type(ORDER), F.col("id"))).alias(
            "order_count"
        ),
    )
    latest_date = events.select(date_of(F.max("timestamp"))).scalar()
    return session_stats.join(distinct_counts, "customer_id").select(
        "customer_id",
        "first_seen",
        "last_seen",
        "events",
        "sessions",
        "active_days",
        "total_minutes",
        "median_minutes",
        "devices",
        "order_count",
        "first_order_time",
        F.date_diff(latest_date, date_of("last_seen")).alias("idle_days"),
    )


def cohort_retention(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Count active and buying customers by weekly cohort and week offset."""
    cohort_week = F.min("week").over(Window.partitionBy("customer_id"))
    week_offset = (F.date_diff("week", "cohort_week") / 7).cast("int")
    # Every customer is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        session_table(events, timeout_minutes, has_order=contains_order())
        .groupBy("customer_id", week_of("session_start").alias("week"))
        .agg(F.bool_or("has_order").alias("bought"))
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if("bought").alias("buying_customers"),
        )
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "buying_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
        )
    )


def count_rolling_active_customers(
    events: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute the exact count of active customers per trailing N-day window, as ``active_Nd``.

    For each date, only a customer's most recent active day counts. Each active day therefore
    covers the dates until the customer's next one, which turns distinct counts into sums.
    """
    next_active_day = F.lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    age = F.col("age")
    return (
        events.select("customer_id", date_of("timestamp").alias("day"))
        .distinct()
        .withColumn(
            "covers", F.least(F.date_diff(next_active_day, "day"), F.lit(max(windows)))
        )
        .groupBy("day", "covers")
        .agg(F.count("*").alias("customers"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("covers") - 1)))
        .groupBy(F.date_add("day", age).alias("activity_date"))
        .agg(
            F.min(age).alias("age"),
            *(
                F.sum(F.when(age < days, F.col("customers"))).alias(f"active_{days}d")
                for days in windows
            ),
        )
        .where(age == 0)
        .drop("age")
    )


def signup_conversion(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Compute conversions and the median hours and visits to convert, by sign-up week.

    The sign-up time is the customer's earliest sign-up event. The conversion is their first order
    at or after that time. The visit count includes both the sign-up and the order session.
    """
    signups = (
        events.where(is_event_type(SIGN_UP))
        .groupBy("customer_id")
        .agg(F.min("timestamp").alias("signed_up"))
    )
    funnel_events = sessionize(events, timeout_minutes).where(
        is_event_type(SIGN_UP) | is_event_type(ORDER)
    )
    order_time = F.min(F.when(is_event_type(ORDER), F.col("timestamp")))
    order_session_id = F.min(F.when(is_event_type(ORDER), F.col("session_id")))
    customer_stats = (
        lookup(funnel_events, signups, ["customer_id"])
        .where(F.col("timestamp") >= F.col("signed_up"))
        .groupBy("customer_id", week_of("signed_up").alias("signup_week"))
        .agg(
            micros_between(F.min("signed_up"), order_time).alias("wait_us"),
            (order_session_id - F.min("session_id") + 1).alias("visits"),
        )
    )
    weekly_stats = summarize(
        customer_stats,
        by=["signup_week"],
        percentiles={"median_us": median("wait_us"), "median_visits": median("visits")},
        totals={
            "signups": F.lit(1),
            "converted": F.col("visits").isNotNull().cast("int"),
        },
    )
    median_hours = (F.col("median_us") / MICROS_PER_HOUR).alias("median_hours")
    return weekly_stats.select(
        "signup_week", "signups", "converted", median_hours, "median_visits"
    )


def sample_customers(events: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all events for a fraction of customers, sampled by a hash of customer id and seed.

    Membership is stable across reruns and new rows, and a larger fraction yields a superset.
    """
    normalized_hash = (
        F.xxhash64(F.lit(seed), F.col("customer_id").cast("string")) / 2.0**64 + 0.5
    )
    return events.where(normalized_hash < fraction)
