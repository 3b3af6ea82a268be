"""Data quality reports for the raw feed and the stored table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.json import (
    mark_strings,
    marked_json_type,
    parse_object,
    unmark_string,
)
from footfall.functions.time import (
    MICROS_PER_DAY,
    as_seconds,
    micros_between,
    minutes_to_micros,
)
from footfall.operators.cleaning import OUTCOMES, classify_lines
from footfall.operators.joins import lookup
from footfall.operators.percentiles import Percentile, summarize
from footfall.operators.sessions import SESSION_KEY, sessionize
from footfall.sources.scratch import materialize
from footfall.vocabulary import NONE_LABEL, TIMEOUT_MINUTES


def count_line_outcomes_by_file(lines: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, and the duplicated ids among its kept lines."""
    kept_id = F.when(F.col("outcome") == "kept", F.col("id"))
    line_count = F.col("lines")
    return (
        classify_lines(lines)
        .groupBy("file_name", "outcome", kept_id.alias("id"))
        .agg(F.count("*").alias("lines"))
        .groupBy("file_name")
        .agg(
            F.sum(line_count).alias("lines"),
            *(
                F.sum(
                    F.when(F.col("outcome") == outcome, line_count).otherwise(0)
                ).alias(outcome)
                for outcome in OUTCOMES
            ),
            F.count_if(F.col("id").isNotNull() & (line_count > 1)).alias(
                "repeated_ids"
            ),
        )
    )


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Report how often each key of ``event`` occurs, by event type and JSON value type."""
    parsed = parse_object(F.col("marked"), "type: string, event: map<string, string>")
    events = (
        lines.withColumn("marked", mark_strings(F.col("line")))
        .select("file_name", F.inline(F.array(parsed)))
        .where(F.col("event").isNotNull())
    )

    # A parsed map retains duplicate keys. Reverse the entries so the last occurrence is used.
    keys = F.reverse(F.map_keys("event"))
    values = F.reverse(F.map_values("event"))
    # Add a null sentinel key to each line, so the same pass also counts lines per event type.
    key_or_sentinel = F.explode(
        F.array_append(F.array_distinct("keys"), F.lit(None).cast("string"))
    )
    value = F.element_at(
        "values", F.array_position("keys", F.col("json_key")).cast("int")
    )
    event_type = F.coalesce(unmark_string(F.col("type")), F.lit(NONE_LABEL))
    counts = materialize(
        events.withColumns({"event_type": event_type, "keys": keys, "values": values})
        .withColumn("json_key", key_or_sentinel)
        .groupBy("event_type", "json_key", marked_json_type(value).alias("kind"))
        .agg(F.count("*").alias("lines"), F.min("file_name").alias("first_file"))
    )

    is_total = F.col("json_key").isNull()
    totals = counts.where(is_total).select(
        "event_type", F.col("lines").alias("all_lines")
    )
    share = (F.col("lines") / F.col("all_lines")).alias("share")
    return lookup(counts.where(~is_total), totals, ["event_type"]).select(
        "event_type", "json_key", "kind", "lines", share, "first_file"
    )


def profile_lateness(
    deliveries: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Summarize the delay between event time and arrival time for each batch."""
    delay = F.col("delay_us")
    percentiles = {
        "median_delay_seconds": Percentile("delay_us", 0.5),
        "p99_delay_seconds": Percentile("delay_us", 0.99),
        "max_delay_seconds": Percentile("delay_us", 1.0),
    }
    batch_stats = summarize(
        deliveries.withColumn("delay_us", micros_between("timestamp", "received_at")),
        by=["batch_no"],
        percentiles=percentiles,
        totals={
            "deliveries": F.lit(1),
            "no_time": delay.isNull().cast("int"),
            "early": (delay < 0).cast("int"),
            "over_timeout": (delay > minutes_to_micros(timeout_minutes)).cast("int"),
            "over_day": (delay > MICROS_PER_DAY).cast("int"),
        },
    )
    return batch_stats.withColumns({name: as_seconds(name) for name in percentiles})


def find_misnumbered_sessions(
    stored_events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Return stored sessions that don't match exactly one session recomputed from all stored events.

    Each row counts the session's ``events``, the recomputed ``true_sessions`` they belong to, and
    the ``missing_events`` of those sessions that are stored under another id.
    """
    recomputed = sessionize(
        stored_events.withColumnRenamed("session_id", "stored_id"), timeout_minutes
    )
    return (
        recomputed.groupBy(*SESSION_KEY, "stored_id")
        .agg(F.count("*").alias("events"))
        .repartition("customer_id")
        .withColumn(
            "true_events", F.sum("events").over(Window.partitionBy(*SESSION_KEY))
        )
        .groupBy("customer_id", F.col("stored_id").alias("session_id"))
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("true_sessions"),
            F.sum(F.col("true_events") - F.col("events")).alias("missing_events"),
        )
        .where((F.col("true_sessions") > 1) | (F.col("missing_events") > 0))
    )
