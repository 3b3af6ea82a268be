"""A per-customer index of the stored events' time cells, so merges can avoid scanning the events.

The index is a change log in which the latest row for each cell is current. It records the event
table version it reflects, and merges keep it up to date. After any other change, or a failure
between the two commits, the versions differ and it is rebuilt from three event columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.measures import max_measure, min_measure
from footfall.operators.sessions import CELL_COLUMN, aggregate_time_cells
from footfall.store.event_table import EventTable

_STATE_COLUMNS = ("session_start", "session_end", "events", "session_id", "version")
_MIXED_SESSION_ID = 0


def build_cell_index(events: DataFrame, timeout_minutes: float) -> DataFrame:
    """Aggregate stored events into time cells with their ``session_id``, or 0 if it is mixed."""
    id_bounds = {
        "lowest_id": min_measure(F.col("session_id")),
        "highest_id": max_measure(F.col("session_id")),
    }
    common_id = F.when(F.col("lowest_id") == F.col("highest_id"), F.col("lowest_id"))
    cells = aggregate_time_cells(events, timeout_minutes, **id_bounds)
    return cells.withColumn("session_id", common_id.otherwise(_MIXED_SESSION_ID)).drop(
        *id_bounds
    )


def read_customer_cells(table: EventTable, df: DataFrame) -> DataFrame:
    """Read the indexed cells of the customers in ``df``, scanning only their buckets.

    The index is rebuilt first if it is stale.
    """
    index = table.cells
    if index.properties.get("events_version") != table.version:
        cells = build_cell_index(table.read(), table.timeout_minutes)
        index.fill(
            _with_table_version(cells, table),
            properties={"events_version": table.version},
        )
    return _get_latest_cells(index.of_customers(df)).drop("version")


def update_cell_index(table: EventTable, changed_cells: DataFrame) -> None:
    """Append the cells changed by the table's last commit to the index."""
    table.cells.add(
        _with_table_version(changed_cells, table),
        _get_latest_cells,
        properties={"events_version": table.version},
    )


def _with_table_version(cells: DataFrame, table: EventTable) -> DataFrame:
    return cells.withColumn("version", F.lit(table.version))


def _get_latest_cells(log: DataFrame) -> DataFrame:
    return log.groupBy("customer_id", CELL_COLUMN).agg(
        *(F.max_by(c, "version").alias(c) for c in _STATE_COLUMNS)
    )
