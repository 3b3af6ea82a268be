"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.sources.scratch import scratch_scope
from footfall.sources.tables import FolderTable, Position
from footfall.store.events import iter_batches


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under one ``folder``.

    Spark replays a micro-batch if the query stopped before checkpointing it. Writes are idempotent:
    each carries the batch's position, and a table skips positions it has already committed. A job
    writes its state table last, so a replayed batch computes the same rows as before.

    Per-customer state is kept in tables rather than in Spark's state store, which would cause skew
    by routing all events of a high-volume customer through one task. Each micro-batch is processed
    with the batch operators instead.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def open_table(
        self, name: str, schema: StructType | str, partition_by: Column | None = None
    ) -> FolderTable:
        table = FolderTable(self.spark, f"{self.folder}/{name}", schema, partition_by)
        table.create()
        return table

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, position: Position) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Process the stream every ``interval`` until the returned query is stopped."""
        return self._start(stream, processingTime=interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(stream, availableNow=True).awaitTermination()

    def _start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._process_batch)
            .trigger(**trigger)
            .start()
        )

    def _process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with scratch_scope():
                self.process(batch_df, (batch_id,))
        finally:
            batch_df.unpersist()


class DeliveryJob(StreamJob):
    """A job whose result depends on processing deliveries one ``batch_no`` at a time.

    A micro-batch may contain several deliveries, for example after downtime, but each delivery
    must appear in the source atomically.
    """

    def process(self, batch_df: DataFrame, position: Position) -> None:
        for batch_no, delivery_df in iter_batches(batch_df):
            self.process_delivery(delivery_df, batch_no, (*position, batch_no))

    @abstractmethod
    def process_delivery(
        self, delivery_df: DataFrame, batch_no: int, position: Position
    ) -> None:
        """Update the tables with one delivery."""
