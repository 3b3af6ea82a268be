"""Convert sessions to nested documents of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.measures import total
from footfall.operators.sessions import SESSION_KEY
from footfall.operators.timeline import look_around, explode_duplicates
from footfall.vocabulary import TIMEOUT_MINUTES


def session_documents(
    events: DataFrame,
    events_per_document: int = 100,
    timeout_minutes: float = TIMEOUT_MINUTES,
) -> DataFrame:
    """Build documents containing each session's start, end and ordered ``events``.

    Sessions exceeding ``events_per_document`` are split into chunks with a 1-based ``chunk_no``.
    """
    indexed_events = look_around(
        events.select(
            "customer_id", "timestamp", "id", "event_type", "query", "page", "referrer"
        ),
        earlier={"events_before": total(F.col("copies"))},
        timeout_minutes=timeout_minutes,
    )
    event_index = F.col("events_before") + F.col("copy_no")
    chunk_no = F.call_function("div", event_index, F.lit(events_per_document)) + 1
    event = F.struct(
        "id",
        F.col("event_type").alias("type"),
        F.col("timestamp").alias("time"),
        "query",
        "page",
        "referrer",
    )
    sorted_events = F.sort_array(
        F.collect_list(F.struct(event_index, event.alias("event")))
    )["event"]
    return (
        explode_duplicates(indexed_events)
        .groupBy(
            *SESSION_KEY, chunk_no.alias("chunk_no"), "session_start", "session_end"
        )
        .agg(sorted_events.alias("events"))
    )
