"""Streaming jobs that ingest, deduplicate and monitor a raw event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.events import is_identified, is_event_type
from footfall.functions.time import week_of
from footfall.operators.cleaning import clean_events, rejects, prepare_lines_for_load
from footfall.schema import (
    CLEAN_EVENTS_SCHEMA,
    DELIVERIES_SCHEMA,
    REJECTED_LINES_SCHEMA,
)
from footfall.sources.tables import Position
from footfall.store.events import deduplicate_deliveries
from footfall.streaming.job import StreamJob
from footfall.vocabulary import ORDER, SEARCH


class LogIngest(StreamJob):
    """Splits ``(file_name, line)`` rows into clean ``events`` and ``rejects``, parsing each once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = self.open_table("events", CLEAN_EVENTS_SCHEMA)
        self.rejects = self.open_table("rejected_lines", REJECTED_LINES_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return prepare_lines_for_load(stream)

    def process(self, batch_df: DataFrame, position: Position) -> None:
        self.events.append(clean_events(batch_df), position)
        self.rejects.append(rejects(batch_df, "file_name", "line"), position)


class Deduplication(StreamJob):
    """Writes the first delivery of each id to ``events`` and rows with null ids to ``quarantine``.

    The output table serves as the deduplication state, so duplicates are detected no matter how
    late they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = self.open_table("events", DELIVERIES_SCHEMA)
        self.quarantine = self.open_table("without_id", DELIVERIES_SCHEMA)

    def process(self, batch_df: DataFrame, position: Position) -> None:
        self.quarantine.append(batch_df.where(F.col("id").isNull()), position)
        self.events.append(
            deduplicate_deliveries(batch_df, self.events.read()), position
        )


class TrafficMonitor(StreamJob):
    """Upserts event counts per sliding event-time window into ``windows``.

    There is no watermark, so all late events are counted. The state is one small row per window,
    but Spark keeps a state store per shuffle partition, so read the stream in a SparkSession with
    few shuffle partitions.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self.length, self.slide = length, slide
        self.windows = self.open_table(
            "traffic_windows",
            """window_start timestamp_ntz, window_end timestamp_ntz,
            events bigint, identified_events bigint, searches bigint, order_events bigint""",
            partition_by=week_of("window_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        counts = stream.groupBy(F.window("timestamp", self.length, self.slide)).agg(
            F.count("*").alias("events"),
            F.count_if(is_identified()).alias("identified_events"),
            F.count_if(is_event_type(SEARCH)).alias("searches"),
            F.count_if(is_event_type(ORDER)).alias("order_events"),
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return counts.withColumns(bounds).drop("window")

    def process(self, batch_df: DataFrame, position: Position) -> None:
        # Force evaluation so the state store commits, even if the table already has this batch.
        batch_df.count()
        self.windows.update(batch_df, batch_df, ["window_start"], position)
