"""Incremental order metrics over an event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.cleaning import identified
from footfall.operators.measures import earliest_order_time
from footfall.operators.order_metrics import (
    order_medians,
    with_order_metric_values,
    order_sessions,
)
from footfall.operators.sessions import merge_spans, assign_session_ids
from footfall.sources.exports import publish_metrics
from footfall.sources.scratch import materialize
from footfall.sources.tables import Position
from footfall.store.customer_table import APPENDS_PER_FOLD, CustomerTable
from footfall.store.sessions import SPAN_SCHEMA
from footfall.streaming.job import DeliveryJob
from footfall.vocabulary import MEDIAN_MINUTES, MEDIAN_VISITS, TIMEOUT_MINUTES


class LiveOrderMetrics(DeliveryJob):
    """Republishes the order metrics after every delivery and appends them to ``log``.

    Medians are computed from ``value_counts``, to which each delivery appends count deltas for the
    affected customers. The deltas are derived from those customers' buckets in ``spans``, which
    stores partial sessions per delivery that merge into complete sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame | None = None,
        timeout_minutes: float = TIMEOUT_MINUTES,
    ):
        super().__init__(spark, folder)
        self.timeout_minutes = timeout_minutes
        self.metrics_path = f"{folder}/order_metrics.json"
        self.log = self.open_table(
            "metrics_log",
            f"""batch_no int, qualifying_sessions bigint,
            {MEDIAN_VISITS} double, {MEDIAN_MINUTES} double""",
        )
        self.spans = CustomerTable(
            spark, f"{folder}/spans", f"{SPAN_SCHEMA}, order_time timestamp_ntz"
        )
        self.spans.create()
        self.value_counts = self.open_table(
            "value_counts", "visits bigint, qualifying_us bigint, n bigint"
        )
        if history is not None:
            initial_position = (-1,)
            sessions = order_sessions(identified(history), timeout_minutes)
            self.spans.fill(sessions, initial_position)
            stored_spans = self.spans.read().withColumn("n", F.lit(1))
            self.value_counts.append(self._count_values(stored_spans), initial_position)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("batch_no", "customer_id", "ip", "timestamp", "event_type")

    def process_delivery(
        self, delivery_df: DataFrame, batch_no: int, position: Position
    ) -> None:
        if self.log.has_reached(position):
            return
        new_spans = order_sessions(identified(delivery_df), self.timeout_minutes)
        new_spans = materialize(new_spans.select(self.spans.schema.names))
        # Retract the affected customers' old values (n = -1) and add the recomputed ones (n = 1).
        stored_spans = self.spans.of_customers(new_spans).withColumn(
            "n", F.explode(F.lit([-1, 1]))
        )
        count_deltas = self._count_values(
            stored_spans.union(new_spans.withColumn("n", F.lit(1)))
        )
        self.value_counts.append(count_deltas, position)
        self.spans.add(new_spans, self._sessions, position)
        if len(self.value_counts.folders()) > APPENDS_PER_FOLD:
            self.value_counts.replace(_sum_value_counts(self.value_counts.read()))

        counts = self.value_counts.read()
        metrics = order_medians(counts, weight="n", qualifying_sessions=F.col("n"))
        published = publish_metrics(metrics, self.metrics_path)
        self.log.append(published.withColumn("batch_no", F.lit(batch_no)), position)

    def _sessions(self, spans: DataFrame, *extra_keys: str) -> DataFrame:
        keys = ["customer_id", *extra_keys]
        sessionized_spans = assign_session_ids(spans, self.timeout_minutes, keys)
        return merge_spans(sessionized_spans, keys, order_time=earliest_order_time())

    def _count_values(self, spans: DataFrame) -> DataFrame:
        samples = with_order_metric_values(self._sessions(spans, "n"), by=["n"])
        return _sum_value_counts(samples.where(F.col("qualifying_us").isNotNull()))


def _sum_value_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("visits", "qualifying_us")
        .agg(F.sum("n").alias("n"))
        .where("n <> 0")
    )
