"""Event schemas for each pipeline stage, from the raw log to the stored table."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def _event_fields(customer_id_type: DataType) -> list[StructField]:
    return _fields(
        id=LongType(),
        event_type=StringType(),
        timestamp=TimestampNTZType(),
        customer_id=customer_id_type,
        user_agent=StringType(),
        ip=StringType(),
        query=StringType(),
        page=StringType(),
        referrer=StringType(),
    )


CLEAN_EVENTS_SCHEMA = StructType(_event_fields(StringType()))
STORED_EVENTS_SCHEMA = StructType(
    CLEAN_EVENTS_SCHEMA.fields + _fields(session_id=LongType())
)
CURRENT_EVENTS_SCHEMA = StructType(
    _event_fields(LongType()) + _fields(last_batch_no=IntegerType())
)

SHOP_EVENTS_SCHEMA = StructType(
    _event_fields(LongType()) + _fields(product=LongType(), position=LongType())
)
DELIVERIES_SCHEMA = StructType(
    _fields(
        delivery_id=LongType(), batch_no=IntegerType(), received_at=TimestampNTZType()
    )
    + SHOP_EVENTS_SCHEMA.fields
)

STORED_SESSIONS_SCHEMA = """
    customer_id string, session_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
    events bigint, order_time timestamp_ntz
"""
LOG_LINES_SCHEMA = "line_id bigint, file_name string, line string"
REJECTED_LINES_SCHEMA = "file_name string, line string, reason string"
EVENT_RECORDS_SCHEMA = """
    id bigint,
    type string,
    event struct<
        `user-agent`: string, ip: string, `customer-id`: string, timestamp: string,
        query: string, page: string, referrer: string, product: bigint, position: bigint
    >
"""

EVENTS_TABLE = "webshop_events"
SESSIONS_TABLE = "webshop_sessions"
# Maximum lengths of the stored table's string columns, in characters.
MAX_TEXT_LENGTHS = {"event_type": 50, "customer_id": 255, "ip": 50}
