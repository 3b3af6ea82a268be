"""Device-level visits, keyed by exact IP address and user agent regardless of login."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import has_device
from footfall.functions.text import device_class
from footfall.functions.time import MICROS_PER_SECOND, as_seconds, micros_between
from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup
from footfall.operators.measures import first_non_null, contains_order
from footfall.operators.sessions import (
    CELL_COLUMN,
    assign_session_ids,
    session_table,
    aggregate_time_cells,
    with_time_cell,
)
from footfall.operators.timeline import look_around
from footfall.sources.scratch import materialize
from footfall.vocabulary import TIMEOUT_MINUTES

DEVICE_KEY = ("ip", "user_agent")


def _has_device_key() -> Column:
    """Check for a non-empty IP and user agent, as empty strings would link unrelated visitors."""
    return (F.col("ip") != "") & (F.col("user_agent") != "")


def anonymous_sessions(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Sessionize anonymous events by device. Logged-in events do not keep a session alive."""
    anonymous = events.where(F.col("customer_id").isNull() & has_device())
    return session_table(
        anonymous, timeout_minutes, DEVICE_KEY, has_order=contains_order()
    )


def stitch_to_logins(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Match each anonymous event to the next logged-in event in the same device visit."""
    login = F.when(
        F.col("customer_id").isNotNull(), F.struct("customer_id", "id", "timestamp")
    )
    visits = look_around(
        events.where(_has_device_key()).select(
            *DEVICE_KEY, "timestamp", "id", "customer_id"
        ),
        later={"login": first_non_null(login)},
        timeout_minutes=timeout_minutes,
        keys=DEVICE_KEY,
    )
    return visits.where(
        F.col("customer_id").isNull() & F.col("login").isNotNull()
    ).select(
        "id",
        "timestamp",
        "login.customer_id",
        F.col("login.id").alias("login_id"),
        micros_between("timestamp", "login.timestamp").alias("lead_us"),
    )


def detect_automated_visits(
    events: DataFrame,
    min_events: int = 30,
    max_mean_gap_seconds: float = 3,
    timeout_minutes: float = TIMEOUT_MINUTES,
) -> DataFrame:
    """Find likely bot traffic: device visits with at least ``min_events`` distinct events and a
    mean gap below ``max_mean_gap_seconds``.
    """

    def is_automated(event_count: Column, start: Column, end: Column) -> Column:
        max_duration_us = (event_count - 1) * (max_mean_gap_seconds * MICROS_PER_SECOND)
        return (event_count >= min_events) & (
            micros_between(start, end) < max_duration_us
        )

    # Duplicates can only make a visit look faster, so only these candidates need deduplication.
    events = events.where(has_device())
    visit_window = Window.partitionBy(*DEVICE_KEY, "session_id")
    visit_aggs = (F.sum("events"), F.min("session_start"), F.max("session_end"))
    candidates = materialize(
        assign_session_ids(
            aggregate_time_cells(events, timeout_minutes, DEVICE_KEY),
            timeout_minutes,
            DEVICE_KEY,
        )
        .withColumn(
            "is_suspect", is_automated(*(agg.over(visit_window) for agg in visit_aggs))
        )
        .where("is_suspect")
        .select(*DEVICE_KEY, CELL_COLUMN, "session_id")
    )
    mean_gap = as_seconds(micros_between("visit_start", "visit_end")) / (
        F.col("events") - 1
    )
    return (
        lookup(
            with_time_cell(events, timeout_minutes),
            candidates,
            [*DEVICE_KEY, CELL_COLUMN],
        )
        .select(*DEVICE_KEY, "session_id", "id", "timestamp", "customer_id")
        .distinct()
        .groupBy(*DEVICE_KEY, "session_id")
        .agg(
            F.min("timestamp").alias("visit_start"),
            F.max("timestamp").alias("visit_end"),
            F.count("*").alias("events"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .where(is_automated(F.col("events"), F.col("visit_start"), F.col("visit_end")))
        .select(
            *DEVICE_KEY,
            "visit_start",
            "visit_end",
            "events",
            mean_gap.alias("mean_gap_seconds"),
            "customers",
            (device_class(F.col("user_agent")) == "bot").alias("declared_bot"),
        )
    )


def group_linked_customers(events: DataFrame) -> DataFrame:
    """Group customers that are transitively linked by shared devices (connected components).

    The ``group_id`` is the smallest customer id in the group.
    """
    device_customers = materialize(
        events.where(F.col("customer_id").isNotNull() & _has_device_key())
        .select(*DEVICE_KEY, "customer_id")
        .distinct()
    )
    # Linking a device's customers to one of them connects them all without generating every pair.
    devices = device_customers.groupBy(*DEVICE_KEY).agg(
        F.min("customer_id").alias("target")
    )
    edges = lookup(device_customers, devices, DEVICE_KEY).select(
        F.col("customer_id").alias("source"), "target"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    members = (
        edges.groupBy(F.col("source").alias("customer_id"))
        .agg(F.count_if(F.col("source") == F.col("target")).alias("devices_led"))
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("component", "customer_id"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_customers"),
        F.sum("devices_led").alias("group_devices"),
    )
    return lookup(members.select("customer_id", "group_id"), groups, ["group_id"])
