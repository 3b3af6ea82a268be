"""Site search analysis: search outcomes and query reformulations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import event_sort_key, is_event_type, searched_term
from footfall.operators.joins import with_share
from footfall.operators.measures import max_measure, last_non_null
from footfall.operators.sessions import sessionize
from footfall.operators.timeline import look_around
from footfall.vocabulary import CART_ADD, ORDER, TIMEOUT_MINUTES


def search_outcomes(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Count, per term, the searches followed by a cart addition, an order or a session exit."""
    last_event = max_measure(event_sort_key())
    sessionized = sessionize(
        events.withColumn("term", searched_term()),
        timeout_minutes,
        last_add=last_event.where(is_event_type(CART_ADD)),
        last_order=last_event.where(is_event_type(ORDER)),
        last_event=last_event,
    )
    outcomes = {
        "followed_by_cart": event_sort_key() < F.col("last_add"),
        "followed_by_order": event_sort_key() < F.col("last_order"),
        "exits": event_sort_key() == F.col("last_event"),
    }
    return (
        sessionized.where(F.col("term").isNotNull())
        .withColumns(outcomes)
        .select("term", "customer_id", "id", *outcomes)
        .distinct()
        .groupBy("term")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("customer_id").alias("customers"),
            *(F.count_if(name).alias(name) for name in outcomes),
        )
    )


def count_query_reformulations(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Count consecutive searches within a session that change from ``from_term`` to ``to_term``."""
    searches = look_around(
        events.select(
            "customer_id", "timestamp", "id", searched_term().alias("to_term")
        ),
        earlier={"from_term": last_non_null(F.col("to_term"))},
        only=F.col("to_term").isNotNull(),
        timeout_minutes=timeout_minutes,
    )
    pair_counts = (
        searches.where(F.col("from_term") != F.col("to_term"))
        .groupBy("from_term", "to_term")
        .agg(
            F.count("*").alias("refinements"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return with_share(pair_counts, "refinements", ["from_term"], "share")
