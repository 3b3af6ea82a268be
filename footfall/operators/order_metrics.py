"""Metrics for the number and duration of sessions before a customer's first order.

A session *qualifies* if it starts strictly before the customer's first order. The session
containing that order therefore counts with its full duration, unless it starts with the order.
Customers who never order, or whose first event is an order, have no qualifying session and are
excluded rather than counted as zero.

Input sessions must have an ``order_time`` column: the session's earliest order time, or null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import is_event_type
from footfall.functions.time import as_minutes, micros_between, week_of
from footfall.operators.measures import earliest_order_time
from footfall.operators.percentiles import median, summarize
from footfall.operators.sessions import (
    SESSION_KEY,
    session_bounds,
    session_table,
    sessions_by_timeout,
)
from footfall.sources.literals import create_single_column_df
from footfall.vocabulary import MEDIAN_MINUTES, MEDIAN_VISITS, ORDER, TIMEOUT_MINUTES


def filter_order_events(events: DataFrame, order_event: str = ORDER) -> DataFrame:
    return events.where(is_event_type(order_event))


def get_first_order_times(events: DataFrame, order_event: str = ORDER) -> DataFrame:
    """Return the ``first_order_time`` for each buyer."""
    orders = filter_order_events(events, order_event)
    return orders.groupBy("customer_id").agg(
        F.min("timestamp").alias("first_order_time")
    )


def order_sessions(
    events: DataFrame,
    timeout_minutes: float = TIMEOUT_MINUTES,
    order_event: str = ORDER,
) -> DataFrame:
    """Build sessions with ``order_time`` from events that have no session ids."""
    return session_table(
        events, timeout_minutes, order_time=earliest_order_time(order_event)
    )


def stored_order_sessions(
    sessionized: DataFrame, order_event: str = ORDER
) -> DataFrame:
    """Build sessions with ``order_time`` using the events' existing session ids."""
    return session_bounds(sessionized, order_time=earliest_order_time(order_event))


def starts_before_first_order() -> Column:
    return F.col("session_start") < F.col("first_order_time")


def _with_first_order(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    customer_window = Window.partitionBy("customer_id", *by)
    return sessions.withColumn(
        "first_order_time", F.min("order_time").over(customer_window)
    )


def sessions_before_first_order(sessions: DataFrame) -> DataFrame:
    """Return the qualifying sessions with ``first_order_time`` and a ``holds_order`` flag."""
    qualifying_sessions = _with_first_order(sessions).where(starts_before_first_order())
    return qualifying_sessions.withColumn(
        "holds_order", F.col("order_time").isNotNull()
    )


def visits_before_order(sessions: DataFrame) -> DataFrame:
    """Count qualifying sessions as ``session_count`` for each customer with at least one."""
    return (
        sessions_before_first_order(sessions)
        .groupBy("customer_id", "first_order_time")
        .agg(F.count("*").alias("session_count"))
    )


def median_visits_before_order(sessions: DataFrame) -> DataFrame:
    """Compute the median number of qualifying sessions per customer."""
    return summarize(
        visits_before_order(sessions), (), {MEDIAN_VISITS: median("session_count")}
    )


def median_duration_before_order(sessions: DataFrame) -> DataFrame:
    """Compute the median duration in minutes across all qualifying sessions."""
    median_df = summarize(
        sessions_before_first_order(sessions), (), {"us": median("duration_us")}
    )
    return median_df.select(as_minutes("us").alias(MEDIAN_MINUTES))


def with_order_metric_values(
    sessions: DataFrame, by: Sequence[str] = (), sort_col: str = "session_id"
) -> DataFrame:
    """Add the input columns for both medians, null where a session does not contribute.

    ``qualifying_us`` is the duration of a qualifying session. ``visits`` is the customer's count
    of qualifying sessions, set only on their first session by ``sort_col`` (flagged ``is_first``).
    """
    customer_window = Window.partitionBy("customer_id", *by)
    visit_count = F.nullif(F.count("qualifying_us").over(customer_window), F.lit(0))
    return (
        _with_first_order(sessions, by)
        .withColumn(
            "is_first", F.col(sort_col) == F.min(sort_col).over(customer_window)
        )
        .withColumn(
            "qualifying_us", F.when(starts_before_first_order(), F.col("duration_us"))
        )
        .withColumn("visits", F.when(F.col("is_first"), visit_count))
    )


def order_medians(
    samples: DataFrame,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
    weight: str | None = None,
    **totals: Column,
) -> DataFrame:
    """Compute exact medians of ``visits`` and ``qualifying_us`` under their output column names."""
    medians = {MEDIAN_VISITS: median("visits"), MEDIAN_MINUTES: median("qualifying_us")}
    summary = summarize(samples, by, medians, totals, groups, weight)
    return summary.withColumn(MEDIAN_MINUTES, as_minutes(MEDIAN_MINUTES))


def order_metrics(
    sessions: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Compute both order metrics and their underlying counts per group.

    Median visits is computed over ``customers``, those with a qualifying session. Median minutes
    is pooled over all ``qualifying_sessions``. Both are null if no session qualifies.
    """
    is_buyer = F.col("is_first") & F.col("first_order_time").isNotNull()
    return order_medians(
        with_order_metric_values(sessions, by),
        by,
        groups,
        sessions=F.lit(1),
        buyers=is_buyer.cast("int"),
        customers=F.col("visits").isNotNull().cast("int"),
        qualifying_sessions=starts_before_first_order().cast("int"),
    )


def order_metrics_by_timeout(
    events: DataFrame,
    timeouts: Sequence[int],
    key: str = "customer_id",
    ts: str = "timestamp",
    order_event: str = ORDER,
) -> DataFrame:
    """Compute ``order_metrics`` for each ``timeout_minutes``.

    Accepts any DataFrame with a key column, a timestamp column and ``event_type``.
    """
    events = events.select(
        F.col(key).alias("customer_id"), F.col(ts).alias("timestamp"), "event_type"
    ).where(F.col("customer_id").isNotNull())
    sessions = sessions_by_timeout(
        events, timeouts, order_time=earliest_order_time(order_event)
    )
    groups = create_single_column_df(
        events.sparkSession, timeouts, "timeout_minutes int"
    )
    return order_metrics(sessions, groups.columns, groups)


def order_metrics_by_week(sessions: DataFrame) -> DataFrame:
    """Compute ``order_metrics`` by ``order_week``, the week of each buyer's first order."""
    buyer_sessions = _with_first_order(sessions).where(
        F.col("first_order_time").isNotNull()
    )
    cohort_sessions = buyer_sessions.withColumn(
        "order_week", week_of("first_order_time")
    )
    return order_metrics(cohort_sessions, ["order_week"])


def prior_session_metrics(sessions: DataFrame) -> DataFrame:
    """Compute the order metrics excluding the purchase session.

    A buyer with no prior session counts as 0 visits.
    """
    purchase_session_id = F.when(F.col("order_time").isNotNull(), F.col("session_id"))
    customer_window = Window.partitionBy("customer_id")
    is_prior = F.col("session_id") < F.col("first_purchase")
    is_first_purchase = F.col("session_id") == F.col("first_purchase")
    samples = sessions.withColumn(
        "first_purchase", F.min(purchase_session_id).over(customer_window)
    ).withColumns(
        {
            "qualifying_us": F.when(is_prior, F.col("duration_us")),
            "visits": F.when(
                is_first_purchase, F.count_if(is_prior).over(customer_window)
            ),
        }
    )
    return order_medians(
        samples,
        buyers=is_first_purchase.cast("int"),
        prior_sessions=is_prior.cast("int"),
    )


def visits_between_orders(sessions: DataFrame) -> DataFrame:
    """Number each customer's purchase sessions and count the visits since the previous one."""
    purchase_window = Window.partitionBy("customer_id").orderBy("session_id")
    previous_session_id = F.lag("session_id", default=0).over(purchase_window)
    return sessions.where(F.col("order_time").isNotNull()).select(
        *SESSION_KEY,
        F.row_number().over(purchase_window).cast("bigint").alias("purchase_no"),
        (F.col("session_id") - previous_session_id - 1).alias("visits_before"),
    )


def time_before_order(sessions: DataFrame) -> DataFrame:
    """Compute each buyer's total session time before their first order, and the overall median."""
    cutoff_time = F.least("session_end", "first_order_time")
    spent_us = F.greatest(micros_between("session_start", cutoff_time), F.lit(0))
    buyers = (
        _with_first_order(sessions)
        .where(F.col("first_order_time").isNotNull())
        .groupBy("customer_id", "first_order_time")
        .agg(F.sum(spent_us).alias("spent_us"))
    )
    median_df = summarize(buyers, (), {"median_us": median("spent_us")})
    return buyers.select(
        "customer_id",
        "first_order_time",
        as_minutes("spent_us").alias("minutes_before_order"),
        as_minutes(median_df.scalar()).alias("median_minutes"),
    )


def conversion_by_visit_number(sessions: DataFrame) -> DataFrame:
    """Estimate the probability of a first order at each ``visit_no`` as a Kaplan-Meier curve.

    Customers are ``at_risk`` in every visit up to their first purchase. Those who have not
    ordered are right-censored at their latest visit rather than excluded.
    """
    is_purchase = F.col("order_time").isNotNull()
    is_at_risk = F.col("first_order_time").isNull() | (
        F.col("session_start") <= F.col("first_order_time")
    )
    visit_stats = (
        _with_first_order(sessions)
        .where(is_at_risk)
        .groupBy(F.col("session_id").alias("visit_no"))
        .agg(
            F.count("*").alias("at_risk"), F.count_if(is_purchase).alias("first_orders")
        )
        .withColumn("order_rate", F.col("first_orders") / F.col("at_risk"))
    )
    # An unpartitioned window is safe here: one row per visit number, bounded by the date range.
    survival_probability = F.product(1 - F.col("order_rate")).over(
        Window.orderBy("visit_no")
    )
    return visit_stats.withColumn("cumulative_rate", 1 - survival_probability)
