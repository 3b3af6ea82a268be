"""Readers for a dataset folder, which holds one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schema


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, table_schema: StructType | str
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{data_dir}/{name}.parquet")


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed event history, including anonymous events. Rows sharing an id are duplicates."""
    return _read_parquet(spark, data_dir, "shop_events", schema.SHOP_EVENTS_SCHEMA)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered incremental batches, which include resent, corrected and late events."""
    return _read_parquet(spark, data_dir, "event_batches", schema.DELIVERIES_SCHEMA)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw log lines, each with its source file name."""
    return _read_parquet(spark, data_dir, "event_lines", schema.LOG_LINES_SCHEMA)


def read_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed events that have not been flattened or validated."""
    return _read_parquet(spark, data_dir, "event_records", schema.EVENT_RECORDS_SCHEMA)


def read_tracker_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from a second tracker, keeping its original column names."""
    return spark.read.parquet(f"{data_dir}/events.parquet")
