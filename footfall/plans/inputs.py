"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.cleaning import identified, to_stored_schema
from footfall.operators.sessions import sessionize_distinct
from footfall.runtime import ensure_parallelism
from footfall.schema import CLEAN_EVENTS_SCHEMA
from footfall.sources.dataset import read_log_lines, read_shop_events
from footfall.sources.log_files import LogFolder
from footfall.sources.scratch import create_temporary_folder


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical events that have a customer ID, an IP address and a timestamp."""
    return identified(read_shop_events(spark, data_dir))


def build_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and sessionize the history, then convert it to the ten-column storage schema."""
    events = read_history(spark, data_dir).select(CLEAN_EVENTS_SCHEMA.names)
    return to_stored_schema(sessionize_distinct(events))


def read_repartitioned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived log lines, repartitioning them to use all cores.

    Parsing is expensive, so even a single small file benefits from the parallelism.
    """
    return ensure_parallelism(read_log_lines(spark, data_dir))


def restore_log_files(spark: SparkSession, data_dir: str) -> LogFolder:
    """Recreate the original JSON Lines files from the archived log lines in a temporary folder."""
    logs = LogFolder(spark, create_temporary_folder(spark))
    logs.append(read_log_lines(spark, data_dir))
    return logs
