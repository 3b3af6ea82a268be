"""Device-aware sessionization and metrics. Devices are identified by user agent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import device_class
from footfall.functions.time import as_minutes, date_of, minutes_to_micros
from footfall.operators.joins import lookup
from footfall.operators.measures import (
    Measure,
    earliest_order_time,
    first_non_null,
    contains_order,
    last_non_null,
)
from footfall.operators.order_metrics import order_medians, starts_before_first_order
from footfall.operators.percentiles import median, summarize
from footfall.operators.sessions import (
    CELL_COLUMN,
    idle_gap_micros,
    join_cell_labels,
    merge_spans,
    session_number,
    session_table,
    span_window,
    aggregate_time_cells,
)
from footfall.sources.literals import create_single_column_df
from footfall.sources.scratch import materialize
from footfall.vocabulary import DEVICE_SWITCH_MINUTES, TIMEOUT_MINUTES

CUSTOMER_DEVICE_KEY = ("customer_id", "user_agent")
POLICIES = ("merged", "separate", "switch")


def _build_device_switch_cells(
    events: DataFrame,
    timeout_minutes: float,
    switch_minutes: float,
    **measures: Measure
) -> DataFrame:
    """Build time cells with session ids, sized so no timeout or device switch can split a cell."""
    device = F.struct("user_agent")
    cells = aggregate_time_cells(
        events,
        min(timeout_minutes, switch_minutes),
        first_device=first_non_null(device),
        last_device=last_non_null(device),
        **measures,
    )
    device_changed = F.col("first_device.value") != F.lag("last_device.value").over(
        span_window()
    )
    idle_us = F.col("idle_us")
    is_new_session = (idle_us > minutes_to_micros(timeout_minutes)) | (
        F.col("switched") & (idle_us >= minutes_to_micros(switch_minutes))
    )
    flagged_cells = cells.withColumns(
        {"idle_us": idle_gap_micros(), "switched": device_changed}
    )
    return flagged_cells.withColumn("session_id", session_number(is_new_session))


def sessionize_device_switch(
    events: DataFrame,
    timeout_minutes: float = TIMEOUT_MINUTES,
    switch_minutes: float = DEVICE_SWITCH_MINUTES,
) -> DataFrame:
    """Sessionize events, also splitting on a device change after ``switch_minutes`` or more."""
    cells = _build_device_switch_cells(events, timeout_minutes, switch_minutes)
    labels = cells.select("customer_id", CELL_COLUMN, "events", "session_id")
    return join_cell_labels(
        events.drop("session_id"), labels, min(timeout_minutes, switch_minutes)
    )


def sessions_by_policy(
    events: DataFrame,
    timeout_minutes: float = TIMEOUT_MINUTES,
    switch_minutes: float = DEVICE_SWITCH_MINUTES,
) -> DataFrame:
    """Build sessions with ``order_time`` for every ``policy``, using two scans of the events."""
    order_time = earliest_order_time()
    cells = _build_device_switch_cells(
        events, timeout_minutes, switch_minutes, order_time=order_time
    )
    merged_id = session_number(F.col("idle_us") > minutes_to_micros(timeout_minutes))
    ids_by_policy = F.create_map(
        F.lit("merged"), merged_id, F.lit("switch"), F.col("session_id")
    )
    policy_cells = (
        cells.withColumn("ids", ids_by_policy)
        .drop("session_id")
        .select("*", F.explode("ids").alias("policy", "session_id"))
    )
    cross_device = merge_spans(
        policy_cells, ["customer_id", "policy"], order_time=order_time
    )
    per_device = session_table(
        events, timeout_minutes, CUSTOMER_DEVICE_KEY, order_time=order_time
    )
    return cross_device.union(
        per_device.withColumn("policy", F.lit("separate")).select(cross_device.columns)
    )


def compare_device_policies(
    events: DataFrame,
    timeout_minutes: float = TIMEOUT_MINUTES,
    switch_minutes: float = DEVICE_SWITCH_MINUTES,
) -> DataFrame:
    """Compute session counts and order metrics for the ``merged``, ``separate`` and ``switch``
    device policies. Every policy uses the customer's first order across all devices.
    """
    sessions = materialize(
        sessions_by_policy(events, timeout_minutes, switch_minutes).select(
            "policy", "customer_id", "session_start", "duration_us", "order_time"
        )
    )
    purchases = sessions.where(F.col("order_time").isNotNull())
    buyers = purchases.groupBy("customer_id").agg(
        F.min("order_time").alias("first_order_time")
    )
    # Use a join instead of a window to avoid skew: a customer can have any number of devices.
    sessions = lookup(sessions, buyers, ["customer_id"], "left").withColumn(
        "qualifying_us", F.when(starts_before_first_order(), F.col("duration_us"))
    )
    visit_counts = sessions.groupBy("policy", "customer_id").agg(
        F.nullif(F.count("qualifying_us"), F.lit(0)).alias("visits")
    )
    return order_medians(
        sessions.unionByName(visit_counts, allowMissingColumns=True),
        by=["policy"],
        groups=create_single_column_df(events.sparkSession, POLICIES, "policy string"),
        sessions=F.col("session_start").isNotNull().cast("int"),
    )


def device_class_totals(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Aggregate sessions by the device class and weekday (1 is Monday) of their first event.

    Subtotal rows use device class ``all`` or weekday 0.
    """
    first_device_class = first_non_null(F.struct("user_agent")).then(
        lambda device: device_class(device["user_agent"])
    )
    weekday = F.weekday(date_of("session_start")) + 1
    sessions = (
        session_table(
            events,
            timeout_minutes,
            device_class=first_device_class,
            has_order=contains_order(),
        )
        .withColumn("device_class", F.explode(F.array("device_class", F.lit("all"))))
        .withColumn("weekday", F.explode(F.array(weekday, F.lit(0))))
    )
    group_cols = ["device_class", "weekday"]
    first_session_id = F.min("session_id").over(
        Window.partitionBy("customer_id", *group_cols)
    )
    counts = {
        "sessions": F.lit(1),
        "customers": (F.col("session_id") == first_session_id).cast("int"),
        "purchase_sessions": F.col("has_order").cast("int"),
    }
    totals = summarize(
        sessions, group_cols, {"median_us": median("duration_us")}, counts
    )
    return totals.select(
        *group_cols, *counts, as_minutes("median_us").alias("median_minutes")
    )
