"""Predict at a session's first event whether the session will contain an order."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import is_event_type
from footfall.functions.text import device_class, url_host
from footfall.functions.time import as_minutes, micros_between, time_literal
from footfall.models.classifier import fit_classifier
from footfall.operators.measures import any_event, earliest_order_time, first_non_null
from footfall.operators.sessions import SESSION_KEY, session_table
from footfall.vocabulary import CART_ADD, ORDER, TIMEOUT_MINUTES


def _feature_columns() -> dict[str, Column]:
    """Return features known at session start, from the first event and the customer's history."""
    customer_window = Window.partitionBy("customer_id").orderBy("session_id")
    prior_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_purchases = F.count("order_time").over(prior_window)
    gap_minutes = as_minutes(
        micros_between(F.lag("session_end").over(customer_window), "session_start")
    )
    outcome = (
        F.when(F.col("has_order"), "order")
        .when(F.col("has_cart"), "cart")
        .otherwise("look")
    )
    return {
        "entry_type": F.col("entry.event_type"),
        "entry_section": F.regexp_extract("entry.page", "://[^/]*/?([^/?#]*)", 1),
        "entry_host": url_host(F.col("entry.referrer")),
        "device": device_class(F.col("entry.user_agent")),
        "previous_ending": F.lag(outcome).over(customer_window),
        "time_away": F.floor(F.log(4.0, gap_minutes)).cast("string"),
        "has_bought": prior_purchases > 0,
        "purchase_rate": prior_purchases / F.col("session_id"),
        "cart_rate": F.count_if("has_cart").over(prior_window) / F.col("session_id"),
        "novelty": 1 / F.col("session_id"),
    }


def build_session_examples(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Return one row per session with its features and ``has_order`` label. Sessions that start
    with an order have nothing to predict and only contribute to the history features.
    """
    sessions = session_table(
        events,
        timeout_minutes,
        entry=first_non_null(F.struct("event_type", "page", "referrer", "user_agent")),
        has_cart=any_event(is_event_type(CART_ADD)),
        order_time=earliest_order_time(),
    )
    features = _feature_columns()
    return (
        sessions.withColumn("has_order", F.col("order_time").isNotNull())
        .withColumns(features)
        .where(~F.col("entry_type").eqNullSafe(ORDER))
        .select(*SESSION_KEY, "session_start", "order_time", "has_order", *features)
    )


def fit_order_model(examples: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit on ``build_session_examples`` output as of ``cutoff``, ignoring later orders."""
    ordered = F.coalesce(F.col("order_time") < time_literal(cutoff), F.lit(False))
    training = examples.where(F.col("session_start") < time_literal(cutoff))
    return fit_classifier(
        training.withColumn("ordered", ordered), list(_feature_columns()), "ordered"
    )
