"""Load raw event logs, publish the order metrics, and run the built-in jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from footfall import plans
from footfall.operators.constraints import ConstraintError
from footfall.operators.quality import find_misnumbered_sessions
from footfall.plans.maintenance import FILE_BYTES
from footfall.runtime import spark_session
from footfall.schema import DELIVERIES_SCHEMA, EVENTS_TABLE
from footfall.sources import files
from footfall.sources.database import KEY_TYPES, get_configured_table
from footfall.sources.exports import csv_export
from footfall.sources.log_files import LogFolder
from footfall.sources.tables import FolderTable
from footfall.store import deliveries
from footfall.store.database import (
    erase_from_table,
    export_events,
    load_delivery,
    mirror_events,
)
from footfall.store.events import iter_batches, renumber_sessions
from footfall.store.retention import expire_sessions
from footfall.store.studies import publish_timeout_study
from footfall.store.warehouse import (
    Warehouse,
    database_metrics_path,
    report_from_database,
)
from footfall.vocabulary import CANDIDATE_TIMEOUTS, ORDER, TIMEOUT_MINUTES

logger = logging.getLogger(__name__)

JOBS = plans.all_jobs()


def create(spark: SparkSession, target: str) -> None:
    """Create the events table if it does not exist."""
    Warehouse(spark, target).create()


def drop(spark: SparkSession, target: str) -> None:
    """Drop the events table to allow a full reload."""
    _print_unused_folders(Warehouse(spark, target).drop())


def compact(spark: SparkSession, target: str, file_bytes: int) -> None:
    """Apply session id corrections to the events table and compact its small files."""
    events = Warehouse(spark, target).events
    events.compact(file_bytes)
    _print_unused_folders(events.vacuum())


def vacuum(spark: SparkSession, target: str) -> None:
    """Print the superseded folders of the events table, which are safe to delete."""
    _print_unused_folders(Warehouse(spark, target).events.vacuum())


def erase(spark: SparkSession, target: str, requests: str) -> None:
    """Remove the listed customers from the stored events, sessions and rejected lines."""
    Warehouse(spark, target).erase(spark.read.parquet(requests))


def expire(spark: SparkSession, target: str, cutoff: datetime) -> None:
    """Keep only a summary of each stored session that ended before the cutoff."""
    expire_sessions(Warehouse(spark, target).events, cutoff)


def _print_unused_folders(folders: Sequence[str]) -> None:
    if folders:
        logger.warning(
            "Earlier runs wrote these unused folders; they are yours to delete."
        )
        print(*folders, sep="\n")


def load(spark: SparkSession, source: str, target: str, timeout: float) -> None:
    """Validate, sessionize and store raw log files."""
    Warehouse(spark, target).load(LogFolder(spark, source).read(), timeout)


def merge(spark: SparkSession, batches: str, target: str, timeout: float) -> None:
    """Merge numbered batches into the events table, each as a separate load."""
    events = Warehouse(spark, target).events
    for _, batch in iter_batches(spark.read.schema(DELIVERIES_SCHEMA).parquet(batches)):
        events.create()
        deliveries.merge_delivery(events, batch, timeout)


def withdraw(spark: SparkSession, target: str, batch_no: int) -> None:
    """Roll back a merged batch from the events table and print the change counts."""
    changes = deliveries.withdraw(Warehouse(spark, target).events, batch_no)
    for change, n_events in sorted(changes.groupBy("change").count().collect()):
        print(f"{n_events} events {change}")


def report(spark: SparkSession, target: str, order_type: str) -> None:
    """Publish and print the order metrics for the stored events."""
    warehouse = Warehouse(spark, target)
    warehouse.report(order_type)
    print(files.read_text(spark, warehouse.metrics_path), end="")


def run(
    spark: SparkSession, source: str, target: str, timeout: float, order_type: str
) -> None:
    """Create, load and report. Safe to rerun after an interruption."""
    warehouse = Warehouse(spark, target)
    warehouse.run(LogFolder(spark, source).read(), timeout, order_type)
    print(files.read_text(spark, warehouse.metrics_path), end="")


def audit(spark: SparkSession, target: str, timeout: float) -> None:
    """Count the stored sessions whose ids are inconsistent with the timeout."""
    n_misnumbered = find_misnumbered_sessions(
        Warehouse(spark, target).events.read(), timeout
    ).count()
    print(f"{n_misnumbered} stored sessions are misnumbered")


def renumber(spark: SparkSession, target: str, timeout: float) -> None:
    """Recompute the stored session ids using the timeout."""
    renumber_sessions(Warehouse(spark, target).events, timeout)


def export_csv(spark: SparkSession, target: str) -> None:
    """Export the stored events as CSV for a bulk loader and print the output path."""
    export = csv_export(spark, target)
    export.replace(Warehouse(spark, target).events.read())
    print(export.path)


def export_database(
    spark: SparkSession, target: str, table: str, key_bits: int
) -> None:
    """Bring a table in spark.footfall.jdbc.url up to the stored events, in one transaction."""
    database_table = get_configured_table(spark, table)
    database_table.create(key_bits)
    inserted, renumbered = export_events(
        database_table, Warehouse(spark, target).events.read()
    )
    print(f"{inserted} events inserted, {renumbered} renumbered")


def mirror_database(spark: SparkSession, target: str, table: str) -> None:
    """Make a table in spark.footfall.jdbc.url equal the stored events, deleting all other rows."""
    events = Warehouse(spark, target).events.read()
    inserted, renumbered, removed = mirror_events(
        get_configured_table(spark, table), events
    )
    print(f"{inserted} events inserted, {renumbered} renumbered, {removed} removed")


def erase_from_database(spark: SparkSession, table: str, requests: str) -> None:
    """Remove the listed customers from a table in spark.footfall.jdbc.url, and keep them out."""
    removed = erase_from_table(
        get_configured_table(spark, table), spark.read.parquet(requests)
    )
    print(f"{removed} events removed")


def load_database(
    spark: SparkSession, batches: str, table: str, timeout: float
) -> None:
    """Load numbered deliveries into a table in spark.footfall.jdbc.url, a transaction each."""
    database_table = get_configured_table(spark, table)
    rejected_batches = []
    for batch_no, batch in iter_batches(
        spark.read.schema(DELIVERIES_SCHEMA).parquet(batches)
    ):
        try:
            inserted, renumbered = load_delivery(database_table, batch, timeout)
            print(
                f"batch {batch_no}: {inserted} events inserted, {renumbered} renumbered"
            )
        except ConstraintError as error:
            rejected_batches.append(f"batch {batch_no} ({error})")
    if rejected_batches:
        raise ValueError(f"Refused {', '.join(rejected_batches)}.")


def report_database(
    spark: SparkSession, target: str, table: str, order_type: str
) -> None:
    """Publish the order metrics of a table in spark.footfall.jdbc.url, and print them."""
    report_from_database(get_configured_table(spark, table), target, order_type)
    print(files.read_text(spark, database_metrics_path(target, table)), end="")


def drop_from_database(spark: SparkSession, table: str) -> None:
    """Drop the events table of the database in spark.footfall.jdbc.url, to export afresh."""
    get_configured_table(spark, table).drop()


def study(
    spark: SparkSession, source: str, target: str, min_timeout: int, max_timeout: int
) -> None:
    """Write gap and duration histograms from raw log files to help choose a session timeout."""
    publish_timeout_study(
        LogFolder(spark, source).read(), target, min_timeout, max_timeout
    )


def job(spark: SparkSession, name: str, data: str, target: str) -> None:
    """Run a built-in job on a dataset folder and print the output location."""
    plan = JOBS[name]
    accepts_output_dir = "output_dir" in inspect.signature(plan).parameters
    result_df = (
        plan(spark, data, output_dir=target)
        if accepts_output_dir
        else plan(spark, data)
    )
    result_table = FolderTable(spark, f"{target}/results/{name}", result_df.schema)
    result_table.replace(result_df)
    print(*result_table.folders())


COMMANDS = (
    run,
    create,
    load,
    merge,
    withdraw,
    report,
    drop,
    audit,
    renumber,
    compact,
    vacuum,
    erase,
    expire,
    export_csv,
    export_database,
    mirror_database,
    erase_from_database,
    load_database,
    report_database,
    drop_from_database,
    study,
    job,
)

# A command gets one option for each of its parameters.
OPTIONS = {
    "source": {
        "required": True,
        "help": "a JSON-lines file, a folder of them, or a glob",
    },
    "target": {
        "required": True,
        "help": "the folder that holds the tables and reports",
    },
    "batches": {
        "required": True,
        "help": "a Parquet table of deliveries, with their batch_no",
    },
    "batch_no": {"required": True, "type": int, "help": "the number of the delivery"},
    "timeout": {
        "type": float,
        "default": TIMEOUT_MINUTES,
        "help": "session timeout in minutes",
    },
    "order_type": {"default": ORDER, "help": "the event type of an order"},
    "min_timeout": {
        "type": int,
        "default": min(CANDIDATE_TIMEOUTS),
        "help": "in minutes",
    },
    "max_timeout": {
        "type": int,
        "default": max(CANDIDATE_TIMEOUTS),
        "help": "in minutes",
    },
    "file_bytes": {
        "type": int,
        "default": FILE_BYTES,
        "help": "the size of file to aim for",
    },
    "requests": {"required": True, "help": "a Parquet table with a column customer_id"},
    "cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "an ISO date or time",
    },
    "table": {"default": EVENTS_TABLE, "help": "the table's name in the database"},
    "key_bits": {
        "type": int,
        "default": 64,
        "choices": KEY_TYPES,
        "help": "if the table is new",
    },
    "name": {
        "required": True,
        "choices": JOBS,
        "metavar": "JOB",
        "help": "one of %(choices)s",
    },
    "data": {"required": True, "help": "the dataset folder"},
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_parser().parse_args(argv))
    command: Callable[..., None] = arguments.pop("command")
    logging.basicConfig(format="footfall: %(message)s")
    try:
        command(spark_session(), **arguments)
    except (
        PySparkException,
        Py4JJavaError,
        OSError,
        RuntimeError,
        ValueError,
    ) as error:
        logger.error("%s failed: %s", command.__name__, error)
        return 1
    return 0
