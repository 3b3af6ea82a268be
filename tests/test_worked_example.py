"""Operator tests on one day of sample shop events with hand-computed expected results."""

import pytest

from footfall.operators import devices, order_metrics, referrers, timeouts
from footfall.operators.sessions import session_table, sessionize
from tests.support import assert_rows, at, make_event, create_df, collect_sorted_rows

ORDER = "placed_order"
EVENTS_AND_SESSIONS = [
    (make_event(1, 1, "10:00", referrer="r1"), 1),
    (make_event(2, 1, "10:08"), 1),  # Gap equals the timeout.
    (
        make_event(3, 1, "10:16:00.000001"),
        2,
    ),  # Gap exceeds the timeout by one microsecond.
    (make_event(4, 1, "10:20:00.000001", ORDER), 2),
    (make_event(5, 1, "11:00", ORDER), 3),
    (make_event(6, 2, "09:00", ORDER), 1),  # The order is the customer's first event.
    (make_event(7, 2, "09:05"), 1),
    (
        make_event(8, 3, "23:58", referrer="r2"),
        1,
    ),  # No orders; the session spans midnight.
    (make_event(9, 3, "2025-02-06T00:03"), 1),
    (make_event(10, 4, "08:00", referrer="r1"), 1),
    (make_event(11, 4, "09:00", ORDER), 2),  # The order is the session's first event.
    (make_event(12, 4, "09:02"), 2),
    (make_event(13, 5, "07:00"), 1),
    (make_event(14, 5, "07:00:20", referrer="r2"), 1),
    (make_event(15, 5, "07:30"), 2),
    (make_event(16, 5, "08:00"), 3),
    (make_event(17, 5, "08:01", ORDER), 3),
    (make_event(18, 10, "12:00", referrer="r1"), 1),
    (make_event(19, 10, "12:00", referrer="r2"), 1),
    (
        make_event(20, 10, "12:01", user_agent="B"),
        1,
    ),  # Device switch after less than 2 minutes.
    (make_event(21, 10, "12:03", ORDER), 1),  # Switch back after exactly 2 minutes.
    (make_event(22, 10, "12:10"), 1),
]
SESSION_IDS = {row["id"]: session_id for row, session_id in EVENTS_AND_SESSIONS}


@pytest.fixture(scope="module")
def events(spark):
    return create_df(spark, [row for row, _ in reversed(EVENTS_AND_SESSIONS)])


@pytest.fixture(scope="module")
def sessions(events):
    return order_metrics.order_sessions(events)


def get_nonempty_bins(histogram):
    return dict(collect_sorted_rows(histogram.where("n > 0"), "bin", "n"))


def test_sessions_split_only_when_gap_exceeds_timeout(events):
    assert (
        dict(collect_sorted_rows(sessionize(events), "id", "session_id")) == SESSION_IDS
    )


def test_purchase_session_is_counted_unless_order_is_first_event(sessions):
    visits = order_metrics.visits_before_order(sessions)
    assert collect_sorted_rows(visits, "customer_id", "session_count") == [
        (1, 2),
        (4, 1),
        (5, 3),
        (10, 1),
    ]


def test_first_order_times(events):
    assert dict(collect_sorted_rows(order_metrics.get_first_order_times(events))) == {
        1: at("10:20:00.000001"),
        2: at("09:00"),
        4: at("09:00"),
        5: at("08:01"),
        10: at("12:03"),
    }


def test_order_metrics_interpolate_medians(sessions):
    assert order_metrics.order_metrics(sessions).first().asDict() == {
        "sessions": 11,
        "buyers": 5,
        "customers": 4,
        "qualifying_sessions": 7,
        "median_visits_before_order": 1.5,
        "median_session_duration_minutes_before_order": 1.0,
    }


def test_order_metrics_from_stored_session_ids(events):
    stored_sessions = order_metrics.stored_order_sessions(sessionize(events))
    assert collect_sorted_rows(
        order_metrics.median_visits_before_order(stored_sessions)
    ) == [(1.5,)]
    assert collect_sorted_rows(
        order_metrics.median_duration_before_order(stored_sessions)
    ) == [(1.0,)]


def test_prior_session_metrics_exclude_purchase_session(sessions):
    assert_rows(order_metrics.prior_session_metrics(sessions), [(5, 4, 1.0, 1 / 6)])


def test_visits_between_orders(sessions):
    assert collect_sorted_rows(order_metrics.visits_between_orders(sessions)) == [
        (1, 2, 1, 1),
        (1, 3, 2, 0),
        (2, 1, 1, 0),
        (4, 2, 1, 1),
        (5, 3, 1, 2),
        (10, 1, 1, 0),
    ]


def test_time_before_order(sessions):
    minutes_by_customer = {1: 12.0, 2: 0.0, 4: 0.0, 5: 4 / 3, 10: 3.0}
    result = order_metrics.time_before_order(sessions).drop("first_order_time")
    assert_rows(
        result,
        [
            (customer, minutes, 4 / 3)
            for customer, minutes in minutes_by_customer.items()
        ],
    )


def test_durations_by_referrer(events):
    expected = [("r1", 3, 8.0, 6.0), ("r2", 2, 8 / 3, 8 / 3), (None, 6, 1.5, 2.0)]
    assert_rows(referrers.durations_by_referrer(events), expected)


def test_gap_histogram(events):
    bins_with_one_gap = (0, 1, 12, 21, 89, 90, 119)
    bins_with_two_gaps = (3, 6, 15, 24)
    expected = dict.fromkeys(bins_with_one_gap, 1) | dict.fromkeys(
        bins_with_two_gaps, 2
    )
    assert get_nonempty_bins(timeouts.gap_histogram(events)) == expected


def test_duration_histogram(sessions):
    expected = {0: 3, 15: 2} | dict.fromkeys((1, 3, 6, 12, 24, 30), 1)
    assert get_nonempty_bins(timeouts.duration_histogram(sessions)) == expected


def test_timeout_sweep(events):
    sweep = timeouts.timeout_sweep(events).groupBy("timeout_minutes").sum("n")
    assert dict(collect_sorted_rows(sweep)) == {
        5: 13,
        6: 13,
        7: 12,
        8: 11,
        9: 10,
        10: 10,
    }


def test_sessions_can_be_keyed_by_customer_and_device(events):
    assert session_table(events, keys=devices.CUSTOMER_DEVICE_KEY).count() == 12


def test_device_switch_splits_session_when_gap_is_at_least_two_minutes(events):
    sessionized_df = devices.sessionize_device_switch(events)
    assert dict(
        collect_sorted_rows(sessionized_df, "id", "session_id")
    ) == SESSION_IDS | {21: 2, 22: 2}
