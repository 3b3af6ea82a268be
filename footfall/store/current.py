"""Maintain the latest version of each identified event as deliveries correct earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import week_of
from footfall.operators.cleaning import identified
from footfall.operators.constraints import filter_stored_by_id_range
from footfall.operators.joins import lookup
from footfall.operators.ranking import first_row_per_key
from footfall.schema import CURRENT_EVENTS_SCHEMA, DELIVERIES_SCHEMA
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import FolderTable

HISTORY_BATCH = 0


class CurrentEvents:
    """The current state of each event. Batches apply in ascending order; replays are ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        path = f"{folder}/events"
        week = week_of("timestamp")
        hour = F.hour("timestamp")
        self.events = FolderTable(
            spark, path, CURRENT_EVENTS_SCHEMA, week, max_scans=8, spread_by=hour
        )
        self.quarantine = FolderTable(spark, f"{folder}/without_id", DELIVERIES_SCHEMA)
        self.quarantine.create()

    @scratch_scope()
    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from ``history`` unless it already exists.

        History rows that share an id are assumed to be exact duplicates.
        """
        if not self.events.exists():
            initial_events = identified(history).withColumn(
                "last_batch_no", F.lit(HISTORY_BATCH)
            )
            self.events.replace(
                _deduplicate_rows(initial_events.select(CURRENT_EVENTS_SCHEMA.names))
            )

    @scratch_scope()
    def apply(self, batch_no: int, delivery: DataFrame) -> None:
        """Upsert the latest delivery of each id, replacing the whole row. An event whose latest
        version lacks a customer, address or timestamp is deleted. Rows with no id are quarantined.
        """
        position = (batch_no,)
        has_id = F.col("id").isNotNull()
        self.quarantine.append(delivery.where(~has_id), position)

        latest_first = F.bitwise_not("delivery_id")
        latest = materialize(
            first_row_per_key(delivery.where(has_id), "id", latest_first)
        )
        outdated = filter_stored_by_id_range(self.events.read(), latest).join(
            latest, "id", "left_semi"
        )
        upserts = identified(latest).withColumnRenamed("batch_no", "last_batch_no")
        self.events.update(
            materialize(outdated.select("id", "timestamp")), upserts, ["id"], position
        )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicates. Only rows with a repeated id are held in memory for comparison."""
    duplicate_ids = materialize(
        df.groupBy("id").count().where(F.col("count") > 1).select("id")
    )
    unique_rows, duplicate_rows = (
        lookup(df, duplicate_ids, ["id"], how) for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.distinct())
