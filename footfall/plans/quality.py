"""Parsing and data quality checks for incoming data."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.events import is_identified
from footfall.operators import cleaning, constraints, quality
from footfall.plans import sql
from footfall.plans.inputs import read_repartitioned_lines
from footfall.sources.dataset import (
    read_deliveries,
    read_event_records,
    read_shop_events,
)
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import overwrite_table

_IDENTIFIED_RECORDS = """
    SELECT id, type AS event_type, event.timestamp AS timestamp_text,
        event."customer-id" AS customer_id, event."user-agent" AS user_agent,
        event.ip, event.query, event.page, event.referrer
    FROM event_records WHERE event."customer-id" IS NOT NULL AND event.ip IS NOT NULL
"""


def decode_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed lines into flat rows, including anonymous events and product fields."""
    decoded = cleaning.decode_lines(read_repartitioned_lines(spark, data_dir))
    return decoded.where("well_formed").drop("file_name", "line", "well_formed")


DECODE_EVENT_LINES_SQL = f"""
    SELECT * EXCLUDE (file_name, line, timestamp, outcome)
    FROM ({sql.DECODED_LINES}) WHERE outcome NOT IN ('blank', 'malformed')
"""


def rejected_event_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that are malformed or lack a valid timestamp, for repair and replay."""
    classified = cleaning.classify_lines(read_repartitioned_lines(spark, data_dir))
    rejected = cleaning.rejects(classified, "line_id", "file_name", "line")
    return overwrite_table(
        rejected, f"{resolve_output_folder(spark, output_dir)}/quarantined_lines"
    )


REJECTED_EVENT_LINES_SQL = f"""
    SELECT line_id, file_name, line, outcome AS reason
    FROM ({sql.DECODED_LINES}) WHERE outcome IN ('malformed', 'bad_time')
"""


def clean_identified_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten identified customers' records and quarantine those without a valid timestamp."""
    flattened = cleaning.flatten_records(read_event_records(spark, data_dir))
    classified = cleaning.classify_events(flattened)
    output_path = resolve_output_folder(spark, output_dir)
    overwrite_table(
        cleaning.rejects(classified, *flattened.columns),
        f"{output_path}/rejected_records",
    )
    return cleaning.clean_events(classified)


CLEAN_IDENTIFIED_EVENTS_SQL = f"""
    SELECT {sql.CLEAN_COLUMNS}
    FROM (SELECT *, {sql.EVENT_TIME} AS timestamp FROM ({_IDENTIFIED_RECORDS}))
    WHERE timestamp IS NOT NULL
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records that violate primary key or length constraints, by id and rule."""
    incoming = cleaning.flatten_records(read_event_records(spark, data_dir)).where(
        is_identified()
    )
    return constraints.count_constraint_violations(
        incoming, read_shop_events(spark, data_dir)
    )


CONSTRAINT_VIOLATIONS_SQL = f"""
    WITH incoming AS (
        SELECT *, count(id) OVER (PARTITION BY id) AS uses FROM ({_IDENTIFIED_RECORDS})
    )
    SELECT id, rule, count(*) AS n_rows
    FROM (
        SELECT id, 'null_id' AS rule FROM incoming WHERE id IS NULL
        UNION ALL SELECT id, 'duplicate_id' FROM incoming WHERE uses > 1
        UNION ALL SELECT id, 'already_stored' FROM incoming WHERE id IN (SELECT id FROM shop_events)
        UNION ALL SELECT id, 'event_type_too_long' FROM incoming WHERE length(event_type) > 50
        UNION ALL SELECT id, 'customer_id_too_long' FROM incoming WHERE length(customer_id) > 255
        UNION ALL SELECT id, 'ip_too_long' FROM incoming WHERE length(ip) > 50
    )
    GROUP BY ALL
"""


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log file's valid lines, and its dropped lines by reason."""
    return quality.count_line_outcomes_by_file(
        read_repartitioned_lines(spark, data_dir)
    )


FILE_QUALITY_REPORT_SQL = f"""
    SELECT file_name, count(*) AS lines,
        count(*) FILTER (outcome = 'blank') AS blank,
        count(*) FILTER (outcome = 'malformed') AS malformed,
        count(*) FILTER (outcome = 'anonymous') AS anonymous,
        count(*) FILTER (outcome = 'no_ip') AS no_ip,
        count(*) FILTER (outcome = 'bad_time') AS bad_time,
        count(*) FILTER (outcome = 'kept') AS kept,
        count(DISTINCT id) FILTER (outcome = 'kept' AND uses > 1) AS repeated_ids
    FROM (
        SELECT *, count(*) OVER (PARTITION BY file_name, outcome, id) AS uses
        FROM ({sql.DECODED_LINES})
    )
    GROUP BY file_name
"""


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log's JSON keys and value types by event type to detect schema drift."""
    return quality.profile_json_keys(read_repartitioned_lines(spark, data_dir))


JSON_KEY_PROFILE_SQL = f"""
    WITH used AS (
        SELECT *, count(*) OVER (PARTITION BY event_type) AS all_lines
        FROM (
            SELECT line_id, file_name, doc -> '$.event' AS event,
                CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type'
                    ELSE '(none)' END AS event_type
            FROM ({sql.JSON_OBJECTS}) WHERE json_type(doc, '$.event') = 'OBJECT'
        )
    ),
    entries AS (
        SELECT *, unnest(json_keys(event)) AS json_key,
            unnest(json_type(event, '$.*')) AS json_kind,
            generate_subscripts(json_keys(event), 1) AS place
        FROM used
    )
    SELECT event_type, json_key,
        CASE WHEN json_kind = 'VARCHAR' THEN 'string'
            WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_kind) END AS kind,
        count(*) AS lines, count(*) / any_value(all_lines) AS share, min(file_name) AS first_file
    FROM (FROM entries QUALIFY place = max(place) OVER (PARTITION BY line_id, json_key))
    GROUP BY ALL
"""


def delivery_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival delays by batch to show how long sessions can still change."""
    return quality.profile_lateness(read_deliveries(spark, data_dir))


DELIVERY_LATENESS_PROFILE_SQL = """
    SELECT batch_no, count(*) AS deliveries,
        count(*) FILTER (delay IS NULL) AS no_time,
        count(*) FILTER (delay < 0) AS early,
        count(*) FILTER (delay > 480) AS over_timeout,
        count(*) FILTER (delay > 86400) AS over_day,
        median(delay) AS median_delay_seconds,
        quantile_cont(delay, 0.99) AS p99_delay_seconds,
        max(delay) AS max_delay_seconds
    FROM (SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay FROM event_batches)
    GROUP BY batch_no
"""
