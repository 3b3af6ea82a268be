"""Shopping metrics: conversion funnel, cart outcomes and recommendation clicks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import event_sort_key, is_event_type
from footfall.functions.time import as_minutes, micros_between
from footfall.operators.joins import lookup
from footfall.operators.measures import (
    any_event,
    max_measure,
    last_non_null,
    min_measure,
)
from footfall.operators.percentiles import median, summarize
from footfall.operators.sessions import SESSION_KEY, sessionize
from footfall.operators.timeline import look_around
from footfall.sources.literals import create_literal_df
from footfall.sources.scratch import materialize
from footfall.vocabulary import (
    CART_ADD,
    CART_REMOVE,
    ORDER,
    PAGE_VIEW,
    RECOMMENDATION_CLICKS,
    TIMEOUT_MINUTES,
)

FUNNEL_STAGES = (PAGE_VIEW, CART_ADD, ORDER)


def compute_funnel(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Count the first and returning sessions that reach each of ``FUNNEL_STAGES`` in order."""
    sessionized = sessionize(
        events,
        timeout_minutes,
        first_view=min_measure(event_sort_key()).where(is_event_type(PAGE_VIEW)),
        last_order=max_measure(event_sort_key()).where(is_event_type(ORDER)),
    )
    is_add_after_view = is_event_type(CART_ADD) & (
        event_sort_key() > F.col("first_view")
    )
    stage_reached = (
        F.when(is_add_after_view & (event_sort_key() < F.col("last_order")), 3)
        .when(is_add_after_view, 2)
        .when(is_event_type(PAGE_VIEW), 1)
        .otherwise(0)
    )
    visit_kind = F.when(F.col("session_id") == 1, "first").otherwise("returning")
    sessions = sessionized.groupBy(*SESSION_KEY).agg(
        F.max(stage_reached).alias("reached")
    )
    zero_counts = create_literal_df(
        events.sparkSession,
        [(kind, len(FUNNEL_STAGES), 0) for kind in ("first", "returning")],
        "visit_kind string, reached int, sessions int",
    )
    previous_count = F.lag("sessions").over(
        Window.partitionBy("visit_kind").orderBy("stage")
    )
    return (
        zero_counts.union(sessions.select(visit_kind, "reached", F.lit(1)))
        .withColumn("stage", F.explode(F.sequence(F.lit(0), "reached")))
        .groupBy("visit_kind", "stage")
        .agg(F.sum("sessions").alias("sessions"))
        .select(
            "visit_kind",
            "stage",
            F.get(F.lit(list(FUNNEL_STAGES)), F.col("stage") - 1).alias("event_type"),
            "sessions",
            F.try_divide("sessions", previous_count).alias("step_rate"),
        )
        .where(F.col("stage") > 0)
    )


def build_cart_entries(events: DataFrame) -> DataFrame:
    """Replay cart events and return one row each time a ``product`` enters a customer's cart.

    An entry is ``removed``, ordered after ``wait_us``, or neither if it is still in the cart. A
    cart is a set of products and persists across sessions. An order empties the cart, so each
    interval between orders is replayed independently for each product.
    """
    is_change = F.col("product").isNotNull() & (
        is_event_type(CART_ADD) | is_event_type(CART_REMOVE)
    )
    cart_events = events.where(is_change | is_event_type(ORDER)).select(
        "customer_id", "timestamp", "id", "event_type", "product"
    )
    with_next_checkout = look_around(
        cart_events,
        later={"checkout": min_measure(event_sort_key()).where(is_event_type(ORDER))},
        across_sessions=True,
    )
    changes = materialize(
        with_next_checkout.where(is_change).select(
            "customer_id",
            "product",
            "timestamp",
            "id",
            is_event_type(CART_ADD).alias("is_add"),
            F.struct("checkout.timestamp", "checkout.id").alias("checkout"),
        )
    )
    cart_states = look_around(
        changes,
        earlier={"in_cart": last_non_null(F.col("is_add"))},
        later={"removed": any_event(~F.col("is_add"))},
        across_sessions=True,
        keys=("customer_id", "product", "checkout"),
    )
    wait_us = F.when(
        ~F.col("removed"), micros_between("timestamp", "checkout.timestamp")
    )
    return cart_states.where(
        F.col("is_add") & ~F.col("in_cart").eqNullSafe(True)
    ).select("customer_id", "product", "timestamp", "removed", wait_us.alias("wait_us"))


def outcomes_by_product(entries: DataFrame) -> DataFrame:
    """Count each product's ordered, removed and remaining entries from ``build_cart_entries``."""
    is_ordered = F.col("wait_us").isNotNull()
    is_removed = F.col("removed")
    counts = {
        "entries": F.lit(1),
        "ordered": is_ordered.cast("int"),
        "removed": is_removed.cast("int"),
        "left_in_cart": (~is_ordered & ~is_removed).cast("int"),
    }
    products = summarize(entries, ["product"], {"median_us": median("wait_us")}, counts)
    return products.select(
        "product", *counts, as_minutes("median_us").alias("median_minutes_to_order")
    )


def recommendation_outcomes(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Count recommendation clicks by list type and position. A click is ``carted`` if its product
    is added to the cart later in the session, and ``ordered`` if an order follows that add.
    """
    sessionized = sessionize(
        events,
        timeout_minutes,
        last_order=max_measure(event_sort_key()).where(is_event_type(ORDER)),
    ).where(F.col("product").isNotNull())
    join_keys = [*SESSION_KEY, "product"]
    pre_order_key = F.when(event_sort_key() < F.col("last_order"), event_sort_key())
    cart_adds = (
        sessionized.where(is_event_type(CART_ADD))
        .groupBy(*join_keys)
        .agg(
            F.max(event_sort_key()).alias("last_add"),
            F.max(pre_order_key).alias("last_ordered_add"),
        )
    )
    clicks = (
        sessionized.where(F.col("event_type").isin(*RECOMMENDATION_CLICKS))
        .where(F.col("position").isNotNull())
        .select(*join_keys, "timestamp", "id", "event_type", "position")
        .distinct()
    )
    return (
        lookup(clicks, cart_adds, join_keys, "left")
        .groupBy("event_type", "position")
        .agg(
            F.count("*").alias("click_count"),
            F.count_if(event_sort_key() < F.col("last_add")).alias("carted"),
            F.count_if(event_sort_key() < F.col("last_ordered_add")).alias("ordered"),
        )
        .withColumn("cart_rate", F.col("carted") / F.col("click_count"))
    )
