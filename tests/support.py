"""Test data builders and order-insensitive row comparisons."""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_DETAIL_FIELDS = {
    "query": _TEXT,
    "page": _TEXT,
    "referrer": _TEXT,
    "product": _LONG,
    "position": _LONG,
}
_EVENT_FIELDS = {
    "id": _LONG,
    "event_type": _TEXT,
    "timestamp": _TIME,
    "customer_id": _LONG,
    "user_agent": _TEXT,
    "ip": _TEXT,
    **_DETAIL_FIELDS,
}
_NESTED_FIELDS = {
    "user-agent": _TEXT,
    "ip": _TEXT,
    "customer-id": _TEXT,
    "timestamp": _TEXT,
    **_DETAIL_FIELDS,
}
TABLE_SCHEMAS = {
    "shop_events": pa.schema(_EVENT_FIELDS),
    "event_batches": pa.schema(
        {
            "delivery_id": _LONG,
            "batch_no": pa.int32(),
            "received_at": _TIME,
            **_EVENT_FIELDS,
        }
    ),
    "event_lines": pa.schema({"line_id": _LONG, "file_name": _TEXT, "line": _TEXT}),
    "event_records": pa.schema(
        {"id": _LONG, "type": _TEXT, "event": pa.struct(_NESTED_FIELDS)}
    ),
    "events": pa.schema(
        {"event_id": _LONG, "ts": _TIME, "user_id": _LONG, "event_type": _TEXT}
    ),
}

Record = dict[str, Any]


def at(time: str) -> datetime:
    """Parse an ISO timestamp, using an arbitrary fixed date if only a time of day is given."""
    return datetime.fromisoformat(time if "-" in time else f"2025-02-05T{time}")


def make_event(
    id: int | None, customer: int | None, time: str, kind="page_view", **overrides
) -> Record:
    fields = {
        "id": id,
        "event_type": kind,
        "timestamp": at(time),
        "customer_id": customer,
    }
    return {**fields, "user_agent": "A", "ip": "192.0.2.1", **overrides}


def make_deliveries(*batches: Sequence[Record]) -> list[Record]:
    """Build delivery rows with one batch per argument, numbered from 1, and no arrival delay."""
    rows = [
        {"batch_no": batch_no, **row}
        for batch_no, batch in enumerate(batches, 1)
        for row in batch
    ]
    return [
        dict(row, delivery_id=n, received_at=row["timestamp"])
        for n, row in enumerate(rows)
    ]


def nested(row: Record) -> Record:
    """Convert a flat event to the tracker's nested log format."""
    timestamp = row["timestamp"]
    fields = {
        "user-agent": row["user_agent"],
        "ip": row["ip"],
        "customer-id": row["customer_id"],
        "timestamp": (
            timestamp.isoformat() if isinstance(timestamp, datetime) else timestamp
        ),
        **{name: row[name] for name in _DETAIL_FIELDS if row.get(name) is not None},
    }
    return {"id": row["id"], "type": row["event_type"], "event": fields}


def log_line(row: Record) -> str:
    return json.dumps(nested(row))


def write_log(path: Path, *lines: Record | str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(f"{x if isinstance(x, str) else log_line(x)}\n" for x in lines)
    )


def create_df(
    spark: SparkSession, rows: Iterable[Record], table_name: str = "shop_events"
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[table_name])
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write_dataset(data_dir: Path, **tables: Sequence[Record]) -> str:
    """Write the dataset as Parquet and return its directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the dataset's tables as views and return column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan once the query has run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_read(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run ``action`` and return the number of rows its tasks read from files."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with relative ``tolerance``."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, rel=tolerance) if isinstance(v, float) else v
                for v in expected_row
            )
