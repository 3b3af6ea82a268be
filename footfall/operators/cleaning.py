"""Parse raw lines and nested records into clean events, recording why any row is dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import is_identified
from footfall.functions.json import (
    integer_value,
    mark_numbers,
    parse_object,
    text_value,
)
from footfall.functions.text import is_blank
from footfall.functions.time import parse_event_time
from footfall.schema import CLEAN_EVENTS_SCHEMA, STORED_EVENTS_SCHEMA

# Validation outcomes in order of precedence. Each line gets the first one that matches.
OUTCOMES = ("blank", "malformed", "anonymous", "no_ip", "bad_time", "kept")
# Outcomes whose lines are worth repairing and replaying.
REJECTED_OUTCOMES = ("malformed", "bad_time")

# String fields accept any JSON value as text, so an invalid product doesn't reject the whole line.
_LINE_SCHEMA = """
    id: string,
    type: string,
    event: struct<
        `user-agent`: string, ip: string, `customer-id`: string, timestamp: string,
        query: string, page: string, referrer: string, product: string, position: string
    >
"""
# Matches a customer id with single or double quotes, even if the line is not valid JSON.
_CUSTOMER_ID_PATTERN = r"""customer-id["']\s*+:\s*+(?!null)["']?+([^"',}\s]++)"""


def identified(events: DataFrame) -> DataFrame:
    """Filter to events that can be sessionized: those with a customer id, IP and timestamp."""
    return events.where(is_identified() & F.col("timestamp").isNotNull())


def _text_fields(record: Column) -> dict[str, Column]:
    event = record["event"]
    return {
        "event_type": record["type"],
        "timestamp_text": event["timestamp"],
        "customer_id": event["customer-id"],
        "user_agent": event["user-agent"],
        **{name: event[name] for name in ("ip", "query", "page", "referrer")},
    }


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten the nested fields of decoded records into columns, leaving the timestamp unparsed."""
    fields = _text_fields(F.struct("type", "event"))
    return records.select("id", *(value.alias(name) for name, value in fields.items()))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into flat event columns and add a ``well_formed`` flag.

    A well-formed line is exactly one JSON object whose ``id`` is a 64-bit integer or null and
    whose ``event`` is an object or null. Missing keys are null and unknown keys are ignored.
    """
    marked = lines.withColumn("_marked", mark_numbers(F.col("line")))
    # The generator blocks predicate pushdown, which would parse the line again for each filter.
    parsed = F.explode(F.array(parse_object(F.col("_marked"), _LINE_SCHEMA)))
    record = F.col("_record")
    event_id = integer_value(record["id"])
    return marked.withColumn("_record", parsed).select(
        *lines.columns,
        (record.isNotNull() & (record["id"].isNull() | event_id.isNotNull())).alias(
            "well_formed"
        ),
        event_id.alias("id"),
        *(
            text_value(value).alias(name)
            for name, value in _text_fields(record).items()
        ),
        *(
            integer_value(record["event"][name]).alias(name)
            for name in ("product", "position")
        ),
    )


def classify_events(events: DataFrame) -> DataFrame:
    """Add the parsed ``timestamp`` and the validation ``outcome`` to flattened events."""
    outcome = (
        F.when(F.col("customer_id").isNull(), "anonymous")
        .when(F.col("ip").isNull(), "no_ip")
        .when(F.col("timestamp").isNull(), "bad_time")
        .otherwise("kept")
    )
    parsed = events.withColumn("timestamp", parse_event_time(F.col("timestamp_text")))
    return parsed.withColumn("outcome", outcome)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Decode every line and add its ``outcome``, one of ``OUTCOMES``. Supports streaming input."""
    outcome = (
        F.when(F.col("well_formed"), F.col("outcome"))
        .when(is_blank(F.col("line")), "blank")
        .otherwise("malformed")
    )
    return classify_events(decode_lines(lines)).withColumn("outcome", outcome)


def prepare_lines_for_load(lines: DataFrame) -> DataFrame:
    """Classify lines, keeping event columns for valid rows and raw text for rejected rows."""
    outcome = F.col("outcome")
    return classify_lines(lines).select(
        "file_name",
        "outcome",
        F.when(outcome.isin(*REJECTED_OUTCOMES), F.col("line")).alias("line"),
        *(
            F.when(outcome == "kept", F.col(name)).alias(name)
            for name in CLEAN_EVENTS_SCHEMA.names
        ),
    )


def clean_events(classified: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the valid rows with ``lineage_cols`` and the ``CLEAN_EVENTS_SCHEMA`` columns."""
    return classified.where(F.col("outcome") == "kept").select(
        *lineage_cols, *CLEAN_EVENTS_SCHEMA.names
    )


def rejects(classified: DataFrame, *columns: str) -> DataFrame:
    """Return the rejected rows with ``columns`` and a ``reason``."""
    rejected = classified.where(F.col("outcome").isin(*REJECTED_OUTCOMES))
    return rejected.select(*columns, F.col("outcome").alias("reason"))


def extract_customer_ids(lines: DataFrame) -> DataFrame:
    """Extract every ``customer_id`` from each ``line``, even if it is truncated or concatenated."""
    matches = F.regexp_extract_all("line", F.lit(_CUSTOMER_ID_PATTERN))
    customer_id = F.explode(F.array_union(matches, F.array("customer_id"))).alias(
        "customer_id"
    )
    return decode_lines(lines.select("line")).select("line", customer_id).dropna()


def content_hash() -> Column:
    """Hash the ``CLEAN_EVENTS_SCHEMA`` columns to distinguish events by content."""
    values = F.array(
        *(F.col(name).cast("string") for name in CLEAN_EVENTS_SCHEMA.names)
    )
    return F.xxhash64(F.to_json(values)).alias("content_hash")


def to_stored_schema(sessionized: DataFrame) -> DataFrame:
    """Cast to ``STORED_EVENTS_SCHEMA`` by column name. The customer id becomes a string."""
    return sessionized.select(
        [F.col(field.name).cast(field.dataType) for field in STORED_EVENTS_SCHEMA]
    )
