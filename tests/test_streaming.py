"""Streaming tests that interrupt each job after every commit so Spark replays its micro-batches."""

import json
import time
from functools import partial

import pytest

from footfall import LogFolder
from footfall.schema import DELIVERIES_SCHEMA
from footfall.streaming.carts import CartAbandonment
from footfall.streaming.feeds import Deduplication, LogIngest, TrafficMonitor
from footfall.streaming.metrics import LiveOrderMetrics
from footfall.streaming.sessions import (
    ClosedSessions,
    LiveSessionDashboard,
    SessionIdAssignment,
    SessionSummaries,
)
from tests.support import at, make_event, create_df, collect_sorted_rows, write_log

ADD, ORDER = "add_product_to_cart", "placed_order"


class Feed:
    def __init__(self, spark, base_dir, stops):
        self.spark, self.stops = spark, stops
        self.inbox = f"{base_dir}/inbox"
        self.folder = f"{base_dir}/job"
        self.batch_no = 0

    def deliver(self, *events):
        self.batch_no += 1
        rows = [
            {
                "delivery_id": n,
                "batch_no": self.batch_no,
                "received_at": row["timestamp"],
                **row,
            }
            for n, row in enumerate(events, 100 * self.batch_no)
        ]
        create_df(self.spark, rows, "event_batches").coalesce(1).write.parquet(
            self.inbox, "append"
        )
        return self

    def stream(self):
        return self.spark.readStream.schema(DELIVERIES_SCHEMA).parquet(self.inbox)

    def into(self, job_class):
        def run_job():
            job = job_class(self.spark, self.folder)
            job.catch_up(self.stream())
            return job

        return self.stops.rerun_until_done(run_job)


@pytest.fixture
def feed(spark, tmp_path, stops):
    return Feed(spark, tmp_path, stops)


def test_log_ingest_is_exactly_once(spark, tmp_path, stops):
    def run_job():
        job = LogIngest(spark, f"{tmp_path}/job")
        job.catch_up(LogFolder(spark, f"{tmp_path}/logs").stream())
        return job

    for id in (1, 2):
        # The truncated line is synthetic test data.
        write_log(
            tmp_path / "logs" / f"{id}.jsonl",
            make_event(id, 7, "10:00"),
            "",
            f'{{"id": {id}',
        )
        job = stops.rerun_until_done(run_job)
    assert collect_sorted_rows(job.events.read(), "id") == [(1,), (2,)]
    assert collect_sorted_rows(job.rejects.read(), "line") == [
        ('{"id": 1',),
        ('{"id": 2',),
    ]


def test_deduplicates_ids_across_batches(feed):
    feed.deliver(
        make_event(1, 7, "10:00"),
        make_event(1, 8, "10:01"),
        make_event(None, 7, "10:00"),
    )
    feed.into(Deduplication)
    job = feed.deliver(make_event(1, 9, "10:02"), make_event(2, None, "10:02")).into(
        Deduplication
    )
    assert collect_sorted_rows(job.events.read(), "id", "customer_id") == [
        (1, 7),
        (2, None),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "delivery_id") == [(102,)]


def test_traffic_windows_count_each_row_once(feed):
    feed.deliver(make_event(1, 7, "10:00"), make_event(2, 7, "2025-03-30T02:00")).into(
        TrafficMonitor
    )
    job = feed.deliver(make_event(3, None, "10:45", ORDER)).into(TrafficMonitor)
    windows = {
        start: counts for start, _, *counts in collect_sorted_rows(job.windows.read())
    }
    assert len(windows) == 11
    assert windows[at("10:00")] == [2, 1, 0, 1]
    assert windows[at("09:45")] == windows[at("2025-03-30T02:00")] == [1, 1, 0, 0]


def test_late_event_merges_two_stored_sessions(feed):
    feed.deliver(make_event(1, 7, "10:00", ORDER), make_event(2, 7, "10:16")).into(
        SessionSummaries
    )
    job = feed.deliver(make_event(3, 7, "10:08")).into(SessionSummaries)
    assert collect_sorted_rows(job.sessions.read()) == [
        (7, at("10:00"), at("10:16"), 3, True)
    ]


def test_session_ids_continue_across_batches_and_are_null_for_late_events(
    feed, monkeypatch
):
    monkeypatch.setattr("footfall.streaming.sessions.APPENDS_PER_FOLD", 1)
    feed.deliver(make_event(1, 7, "09:00"), make_event(2, 7, "10:01")).into(
        SessionIdAssignment
    )
    feed.deliver(
        make_event(3, 7, "10:00"), make_event(4, 7, "10:01"), make_event(5, 7, "10:09")
    )
    job = feed.deliver(
        make_event(6, 7, "10:08"), make_event(7, 7, "2026-01-01T00:00")
    ).into(SessionIdAssignment)
    session_ids = [
        session_id
        for _, session_id in collect_sorted_rows(
            job.events.read(), "delivery_id", "session_id"
        )
    ]
    assert session_ids == [1, 2, None, 2, 2, None, 3]
    assert collect_sorted_rows(job.customers.read()) == [(7, at("2026-01-01T00:00"), 3)]


def test_closed_sessions_are_emitted_once_and_evicted_from_state(feed):
    job = feed.deliver(make_event(1, 7, "10:00"), make_event(2, 8, "11:08")).into(
        ClosedSessions
    )
    assert collect_sorted_rows(job.closed.read()) == []

    feed.deliver(
        make_event(3, 7, "10:07:59"),
        make_event(4, 7, "10:08"),
        make_event(5, 8, "11:16:01"),
    )
    job = feed.into(ClosedSessions)
    assert collect_sorted_rows(job.closed.read()) == [(7, at("10:00"), at("10:08"), 2)]
    assert collect_sorted_rows(job.late_events.read(), "id") == [(3,)]
    assert collect_sorted_rows(job.open.read(), "customer_id") == [(8,), (8,)]


def test_metrics_are_logged_once_per_batch_and_republished(spark, feed, tmp_path):
    job_class = partial(
        LiveOrderMetrics, history=create_df(spark, [make_event(1, 7, "09:00")])
    )
    metrics_path = tmp_path / "job" / "order_metrics.json"
    feed.deliver(make_event(2, None, "10:00", ORDER)).into(job_class)
    assert list(json.loads(metrics_path.read_text()).values()) == [None, None]

    job = feed.deliver(
        make_event(3, 7, "10:00"), make_event(4, 7, "10:04", ORDER)
    ).into(job_class)
    assert collect_sorted_rows(job.log.read()) == [(1, 0, None, None), (2, 2, 2.0, 2.0)]
    assert list(json.loads(metrics_path.read_text()).values()) == [2.0, 2.0]


def test_live_metrics_update_counts_only_for_affected_customers(spark, feed):
    history = [
        make_event(1, 7, "09:00"),
        make_event(2, 7, "09:10"),
        make_event(3, 7, "09:11", ORDER),
    ]
    history += [make_event(4, 8, "09:00"), make_event(5, 8, "09:03", ORDER)]
    job_class = partial(LiveOrderMetrics, history=create_df(spark, history))
    job = feed.deliver(make_event(6, 7, "09:05")).into(job_class)
    assert collect_sorted_rows(job.log.read()) == [(1, 2, 1.0, 7.0)]
    count_deltas = spark.read.parquet(job.value_counts.folders()[-1])
    assert collect_sorted_rows(count_deltas) == [
        (1, 660_000_000, 1),
        (2, 0, -1),
        (None, 60_000_000, -1),
    ]


def test_late_order_retracts_cart_abandonment(feed):
    feed.deliver(make_event(1, 7, "10:10", ADD), make_event(2, 7, "10:09:59", ADD))
    job = feed.deliver(make_event(3, 8, "10:20", ORDER)).into(CartAbandonment)
    assert collect_sorted_rows(job.abandoned(now=at("10:40")), "delivery_id") == [
        (101,)
    ]
    assert collect_sorted_rows(job.abandoned(now=at("10:41")), "delivery_id") == [
        (100,),
        (101,),
    ]

    job = feed.deliver(
        make_event(4, 7, "10:40", ORDER), make_event(5, 8, "10:20", ADD)
    ).into(CartAbandonment)
    assert collect_sorted_rows(job.abandoned(), "delivery_id") == [(101,)]


def test_dashboard_closes_idle_sessions_without_new_events(spark, feed):
    clock_seconds = [0.0]
    dashboard = LiveSessionDashboard(
        spark, feed.folder, wall_clock=lambda: clock_seconds[0]
    )
    feed.deliver(
        make_event(1, 7, "10:00"), make_event(2, 8, "10:02"), make_event(3, 8, "10:05")
    )
    query = dashboard.start(feed.stream(), interval="200 milliseconds")

    def wait_for_open_sessions(expected):
        deadline = time.monotonic() + 60
        while time.monotonic() < deadline and query.isActive:
            if (
                collect_sorted_rows(
                    dashboard.open_sessions.read(), "customer_id", "duration_minutes"
                )
                == expected
            ):
                return True
            time.sleep(0.2)
        return False

    try:
        assert wait_for_open_sessions([(7, 0.0), (8, 3.0)])
        clock_seconds[0] = 8 * 60
        assert wait_for_open_sessions([(8, 3.0)])
        clock_seconds[0] += 1
        assert wait_for_open_sessions([])
    finally:
        query.stop()
