"""Predict which existing customers will return within a given horizon."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import MICROS_PER_DAY, micros_between, time_literal
from footfall.models.classifier import fit_classifier
from footfall.operators.measures import contains_order
from footfall.operators.sessions import session_table
from footfall.sources.scratch import materialize

HORIZON = timedelta(days=14)


def _feature_columns(as_of: Column) -> dict[str, Column]:
    """Return log-scaled recency and frequency features, aggregated over a customer's sessions."""
    days_ago = micros_between("session_end", as_of) / MICROS_PER_DAY
    aggregates = {
        "days_idle": F.min(days_ago),
        "days_known": F.max(days_ago),
        "active_days": F.count_distinct(F.floor(days_ago)),
        "recent_sessions": F.sum(F.exp(-days_ago / HORIZON.days)),
        "purchase_sessions": F.count_if("has_order"),
        "events_per_session": F.avg("events"),
    }
    return {name: F.log1p(aggregate) for name, aggregate in aggregates.items()}


def build_customer_examples(
    events: DataFrame, as_of: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return one row per customer seen before ``as_of``, with point-in-time features and a label
    for whether they ``returned`` within the horizon.
    """
    event_time = F.col("timestamp")
    start = time_literal(as_of)
    end = time_literal(as_of + horizon)
    customers = (
        session_table(events.where(event_time < start), has_order=contains_order())
        .groupBy("customer_id")
        .agg(
            *(feature.alias(name) for name, feature in _feature_columns(start).items())
        )
    )
    returning = (
        events.where((event_time >= start) & (event_time < end))
        .select("customer_id", F.lit(True).alias("returned"))
        .distinct()
    )
    return customers.join(returning, "customer_id", "left").fillna(False, "returned")


def fit_return_model(
    events: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> PipelineModel:
    """Fit on the last horizon before ``cutoff``, the latest period with fully observed labels."""
    examples = materialize(build_customer_examples(events, cutoff - horizon, horizon))
    return fit_classifier(
        examples, examples.drop("customer_id", "returned").columns, "returned"
    )
