"""Tests for delivery rollback, database loads and the number of rows scanned per delivery."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from footfall.functions.time import MICROS_PER_HOUR, from_epoch_micros
from footfall.store.deliveries import merge_delivery, withdraw
from footfall.store.event_table import EventTable
from footfall.store.events import to_storage_format
from footfall.streaming.metrics import LiveOrderMetrics
from tests.support import (
    at,
    make_deliveries,
    make_event,
    create_df,
    read_table,
    collect_sorted_rows,
    count_rows_read,
    write_dataset,
)

HISTORY = [
    make_event(1, 1, "10:00"),
    make_event(2, 1, "10:16"),
    make_event(3, 2, "2025-02-12T09:00"),
]
BRIDGING_EVENT = make_event(4, 1, "10:08")
BATCHES = make_deliveries(
    [BRIDGING_EVENT, make_event(5, 3, "10:00")],
    [make_event(4, 2, "09:00", page="second"), make_event(4, 2, "09:30"), HISTORY[0]],
    [make_event(4, 3, "09:00", page="third")],
)


@pytest.fixture
def batches(tmp_path):
    return f"{write_dataset(tmp_path / 'data', event_batches=BATCHES)}/event_batches.parquet"


class TestOneCustomersBatch:
    N_EVENTS = 40_000

    @pytest.fixture
    def history(self, spark, monkeypatch):
        """Return events with ten sessions per customer, sized to fill 20 state buckets."""
        monkeypatch.setattr("footfall.store.customer_table.ROWS_PER_BUCKET", 2000)
        columns = {
            "customer_id": F.col("id") % 4000,
            "timestamp": from_epoch_micros(F.expr("id div 4000") * MICROS_PER_HOUR),
            "ip": F.lit("192.0.2.1"),
        }
        df = spark.range(self.N_EVENTS).withColumns(columns)
        return create_df(spark, []).unionByName(df, allowMissingColumns=True)

    def batch(self, spark, *events):
        return create_df(spark, make_deliveries(events), "event_batches")

    def test_merge_reads_only_one_bucket(self, spark, history, tmp_path):
        table = EventTable(spark, str(tmp_path))
        table.store(to_storage_format(history))
        merge_delivery(table, self.batch(spark, make_event(-1, 8, "1969-01-01")))
        late_batch = self.batch(spark, make_event(-2, 7, "1969-01-01"))
        assert (
            10
            <= count_rows_read(spark, lambda: merge_delivery(table, late_batch))
            < self.N_EVENTS / 15
        )
        assert table.attached("corrections").count() == 20
        rows = collect_sorted_rows(
            table.read().where("customer_id = '7'"), "timestamp", "session_id"
        )
        assert [session_id for _, session_id in rows] == list(range(1, 12))

    def test_live_metrics_update_reads_only_one_bucket(self, spark, history, tmp_path):
        job = LiveOrderMetrics(spark, str(tmp_path), history)
        order_batch = self.batch(spark, make_event(-1, 7, "10:00", "placed_order"))
        assert (
            10
            <= count_rows_read(spark, lambda: job.process(order_batch, (0,)))
            < self.N_EVENTS / 15
        )
        assert collect_sorted_rows(job.log.read()) == [(1, 10, 10.0, 0.0)]
