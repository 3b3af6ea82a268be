"""Cart abandonment: detect cart additions with no order within the wait window."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.events import is_event_type
from footfall.functions.time import date_of, minutes_interval, time_literal, week_of
from footfall.operators.cleaning import identified
from footfall.operators.joins import lookup
from footfall.operators.sessions import CELL_COLUMN, with_time_cell
from footfall.sources.scratch import materialize
from footfall.sources.tables import Position
from footfall.store.sessions import read_nearby_partitions
from footfall.streaming.job import StreamJob
from footfall.vocabulary import CART_ADD, ORDER


def flag_converted_adds(
    adds: DataFrame, orders: DataFrame, wait_minutes: float
) -> DataFrame:
    """Add ``answered``: whether the customer ordered within ``wait_minutes`` after ``added_at``.

    Both bounds are inclusive. Time is bucketed into cells of ``wait_minutes``, so each addition
    only needs the last order in its own cell and the first in the next. This avoids a many-to-many
    join between additions and orders.
    """
    wait = minutes_interval(wait_minutes)
    is_same_cell = F.col(CELL_COLUMN) == F.col("own_cell")
    order_bounds = (
        with_time_cell(orders, wait_minutes)
        .withColumnRenamed(CELL_COLUMN, "own_cell")
        .withColumn(
            CELL_COLUMN, F.explode(F.array("own_cell", F.col("own_cell") - wait))
        )
        .groupBy("customer_id", CELL_COLUMN)
        .agg(
            F.max(F.when(is_same_cell, F.col("timestamp"))).alias("last_in_cell"),
            F.min(F.when(~is_same_cell, F.col("timestamp"))).alias("first_in_next"),
        )
    )
    added_at = F.col("added_at")
    is_converted = (F.col("last_in_cell") >= added_at) | (
        F.col("first_in_next") <= added_at + wait
    )
    bucketed_adds = with_time_cell(adds, wait_minutes, "added_at")
    return lookup(
        bucketed_adds, order_bounds, ["customer_id", CELL_COLUMN], "left"
    ).select(*adds.columns, F.coalesce(is_converted, F.lit(False)).alias("answered"))


class CartAbandonment(StreamJob):
    """Tracks unconverted cart additions in ``unanswered``; late orders delete matching rows."""

    def __init__(self, spark: SparkSession, folder: str, wait_minutes: float = 30):
        super().__init__(spark, folder)
        self.wait_minutes = wait_minutes
        self.orders = self.open_table(
            "orders",
            "customer_id bigint, timestamp timestamp_ntz",
            week_of("timestamp"),
        )
        self.unanswered = self.open_table(
            "unanswered_additions",
            "delivery_id bigint, customer_id bigint, product bigint, added_at timestamp_ntz",
            partition_by=date_of("added_at"),
        )

    def abandoned(self, now: datetime | None = None) -> DataFrame:
        """Return unconverted additions whose wait window ended before ``now``.

        Once the feed has ended, omit ``now`` to return all unconverted additions.
        """
        adds = self.unanswered.read()
        if now is None:
            return adds
        deadline = F.col("added_at") + minutes_interval(self.wait_minutes)
        return adds.where(deadline < time_literal(now))

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = identified(stream).where(
            is_event_type(CART_ADD) | is_event_type(ORDER)
        )
        return events.select(
            "delivery_id", "customer_id", "product", "timestamp", "event_type"
        )

    def process(self, batch_df: DataFrame, position: Position) -> None:
        new_orders = batch_df.where(is_event_type(ORDER))
        new_adds = batch_df.where(is_event_type(CART_ADD))
        self.orders.append(new_orders, position)

        # Stored additions can only match new orders; new additions can also match stored orders.
        stored_adds = read_nearby_partitions(
            self.unanswered, "added_at", new_orders, self.wait_minutes, 0
        )
        incoming_adds = new_adds.withColumnRenamed("timestamp", "added_at")
        adds = stored_adds.withColumn("is_new", F.lit(False)).union(
            incoming_adds.select(*stored_adds.columns, F.lit(True))
        )
        orders = read_nearby_partitions(
            self.orders, "timestamp", new_adds, 0, self.wait_minutes
        )
        orders = orders.union(new_orders.select(orders.columns))
        flagged_adds = flag_converted_adds(adds, orders, self.wait_minutes)
        changes = materialize(flagged_adds.where(F.col("is_new") != F.col("answered")))
        self.unanswered.update(
            changes.where("answered"),
            changes.where("is_new"),
            ["delivery_id"],
            position,
        )
