"""End-to-end report tests on small datasets with hand-computed expected rows.

``SHOP_EVENTS`` covers these scenarios, on Wednesday 5 February unless stated otherwise:

- Customer 1 has sessions of 8 and 2 minutes, split by a gap one microsecond over the timeout.
  The first switches from phone to desktop and the second contains the order. A single page view
  follows on Monday.
- Customer 2's first event is an order, which is duplicated.
- Customer 3 starts a session on Sunday at 23:58 and orders 4 minutes later, in the next week.
- Customer 4 has one valid event, whose type differs from the order type only by case.
"""

from datetime import date, timedelta
from math import log

import pytest

from footfall.plans import (
    customers,
    devices,
    navigation,
    orders,
    predictions,
    quality,
    referrers,
    sessions,
    shopping,
    timeouts,
)
from tests.support import assert_rows, at, make_event, log_line, write_dataset

ORDER = "placed_order"
ADD = "add_product_to_cart"
SIGN_UP = "sign_up_success"
WEEK = date(2025, 2, 3)
NEXT_WEEK = date(2025, 2, 10)
MICROSECOND_IN_MINUTES = 1 / 60_000_000

SHOP_EVENTS = [
    make_event(
        1, 1, "10:00", SIGN_UP, user_agent="Phone", referrer="https://A.example:8/x"
    ),
    make_event(2, 1, "10:08", user_agent="Desktop"),
    make_event(3, 1, "10:16:00.000001", user_agent="Desktop", referrer="no address"),
    make_event(
        4,
        1,
        "10:18:00.000001",
        ORDER,
        user_agent="Desktop",
        referrer="http://a.example",
    ),
    make_event(5, 1, "2025-02-10T09:00", user_agent=None),
    *[make_event(6, 2, "11:00", ORDER, user_agent="phone BOT")] * 2,
    make_event(7, 3, "2025-02-09T23:58", SIGN_UP, user_agent="Phone"),
    make_event(8, 3, "2025-02-10T00:02", ORDER, user_agent="Phone"),
    make_event(9, 4, "12:00", "PLACED_ORDER", user_agent="Phone"),
    make_event(10, 4, "12:01", ORDER, ip=None),
    make_event(11, None, "10:12"),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("shop"), shop_events=SHOP_EVENTS)


def test_order_metrics_by_timeout(spark, shop):
    expected = [(minutes, 2, 4, 2.0, 1.0) for minutes in (5, 6, 7)] + [
        (8, 2, 3, 1.5, 4.0)
    ]
    expected += [
        (minutes, 2, 2, 1.0, 11 + MICROSECOND_IN_MINUTES / 2)
        for minutes in (9, 10, 15, 30, 60)
    ]
    assert_rows(orders.order_metrics_by_timeout(spark, shop), expected, tolerance=1e-12)


def test_order_metrics_by_week(spark, shop):
    expected = [(WEEK, 2, 2.0, 5.0), (NEXT_WEEK, 1, 1.0, 4.0)]
    assert_rows(orders.order_metrics_by_week(spark, shop), expected)


def test_order_metrics_other_source(spark, tmp_path):
    rows = [(1, "00:00", ORDER), (1, "12:00", "view"), (1, "12:08", "purchase")]
    rows += [(2, "09:00", "purchase"), (None, "09:00", "view"), (1, None, "purchase")]
    events = [
        {"user_id": user, "ts": ts and at(ts), "event_type": event_type}
        for user, ts, event_type in rows
    ]
    result = orders.order_metrics_other_source(
        spark, write_dataset(tmp_path, events=events)
    )
    assert_rows(result, [(8, 3, 2, 2.0, 4.0), (720, 2, 1, 1.0, 728.0)])


def test_conversion_by_visit_number(spark, shop):
    expected = [(1, 4, 2, 0.5, 0.5), (2, 1, 1, 1.0, 1.0)]
    assert_rows(orders.conversion_by_visit_number(spark, shop), expected)


def test_customer_profiles(spark, shop):
    monday_view_ts = at("2025-02-10T09:00")
    sunday_signup_ts = at("2025-02-09T23:58")
    monday_order_ts = at("2025-02-10T00:02")
    expected = [
        (
            1,
            at("10:00"),
            monday_view_ts,
            5,
            3,
            2,
            10.0,
            2.0,
            2,
            1,
            at("10:18:00.000001"),
            0,
        ),
        (2, at("11:00"), at("11:00"), 2, 1, 1, 0.0, 0.0, 1, 1, at("11:00"), 5),
        (
            3,
            sunday_signup_ts,
            monday_order_ts,
            2,
            1,
            2,
            4.0,
            4.0,
            1,
            1,
            monday_order_ts,
            0,
        ),
        (4, at("12:00"), at("12:00"), 1, 1, 1, 0.0, 0.0, 1, 0, None, 5),
    ]
    assert_rows(customers.customer_profiles(spark, shop), expected)


def test_weekly_retention(spark, shop):
    expected = [(WEEK, 0, 4, 4, 3, 1.0), (WEEK, 1, 4, 1, 0, 0.25)]
    assert_rows(customers.weekly_retention(spark, shop), expected)


def test_signup_to_first_order(spark, tmp_path):
    signup_after_order = make_event(12, 2, "2025-02-10T00:00", SIGN_UP)
    simultaneous_events = [
        make_event(13, 5, "09:00", ORDER),
        make_event(14, 5, "09:00", SIGN_UP),
    ]
    data_dir = write_dataset(
        tmp_path, shop_events=[*SHOP_EVENTS, signup_after_order, *simultaneous_events]
    )
    expected = [(WEEK, 3, 3, 4 / 60, 1.0), (NEXT_WEEK, 1, 0, None, None)]
    assert_rows(customers.signup_to_first_order(spark, data_dir), expected)


def test_linked_customer_groups(spark, tmp_path):
    customer_devices = [
        (9, "a", "A"),
        (5, "a", "A"),
        (5, "b", "A"),
        (7, "b", "A"),
        (7, "b", "A"),
    ]
    customer_devices += [
        (1, "a", "a"),
        (1, "", "A"),
        (9, "", "A"),
        (2, "b", None),
        (None, "c", "A"),
    ]
    events = [
        make_event(id, customer, "10:00", ip=ip, user_agent=agent, timestamp=None)
        for id, (customer, ip, agent) in enumerate(customer_devices)
    ]
    result = devices.linked_customer_groups(
        spark, write_dataset(tmp_path, shop_events=events)
    )
    assert_rows(result, [(1, 1, 1, 1), (5, 5, 3, 2), (7, 5, 3, 2), (9, 5, 3, 2)])


def test_anonymous_visitor_sessions(spark, tmp_path):
    events = [
        make_event(1, None, "10:00"),
        make_event(2, None, "10:08", ORDER),
        make_event(3, 7, "10:12"),
    ]
    events += [
        *[make_event(4, None, "10:17", None)] * 2,
        make_event(5, None, "10:12", user_agent=""),
    ]
    events += [make_event(6, None, "10:12", user_agent=None)]
    result = devices.anonymous_visitor_sessions(
        spark, write_dataset(tmp_path, shop_events=events)
    )
    expected = [
        ("192.0.2.1", "A", 1, at("10:00"), at("10:08"), 2, 8.0, True),
        ("192.0.2.1", "A", 2, at("10:17"), at("10:17"), 2, 0.0, False),
        ("192.0.2.1", "", 1, at("10:12"), at("10:12"), 1, 0.0, False),
    ]
    assert_rows(result, expected)


def test_daily_session_summary(spark, shop):
    expected = [
        (date(2025, 2, 5), 4, 3, 3, 7, 2, 2, 0.5, 1.0),
        (date(2025, 2, 9), 1, 1, 1, 2, 0, 1, 1.0, 4.0),
        (date(2025, 2, 10), 1, 1, 0, 1, 1, 0, 0.0, 0.0),
    ]
    assert_rows(sessions.daily_session_summary(spark, shop), expected)


def test_device_class_rollup(spark, shop):
    single_day_rows = [
        ("bot", 3, 1, 1, 1, 0.0),
        ("desktop", 3, 1, 1, 1, 2.0),
        ("other", 1, 1, 1, 0, 0.0),
    ]
    expected = single_day_rows + [
        (device_class, 0, *totals) for device_class, _, *totals in single_day_rows
    ]
    expected += [
        ("phone", 3, 2, 2, 0, 4.0),
        ("phone", 7, 1, 1, 1, 4.0),
        ("phone", 0, 3, 3, 1, 4.0),
    ]
    expected += [
        ("all", 1, 1, 1, 0, 0.0),
        ("all", 3, 4, 3, 2, 1.0),
        ("all", 7, 1, 1, 1, 4.0),
    ]
    assert_rows(
        devices.device_class_rollup(spark, shop), [*expected, ("all", 0, 6, 4, 3, 1.0)]
    )


def test_device_policy_comparison(spark, tmp_path):
    agent_by_time = {
        "10:00": "A",
        "10:01": "B",
        "10:03": None,
        "10:04": "A",
        "10:12": "A",
    }
    events = [
        make_event(id, 1, time, user_agent=agent)
        for id, (time, agent) in enumerate(agent_by_time.items())
    ]
    events.append(make_event(9, 1, "10:13", ORDER, user_agent="C"))
    result = devices.device_policy_comparison(
        spark, write_dataset(tmp_path, shop_events=events)
    )
    expected = [
        ("merged", 1, 1.0, 13.0),
        ("separate", 4, 3.0, 0.0),
        ("switch", 2, 2.0, 5.5),
    ]
    assert_rows(result, expected)


def test_timeout_sweep_summary(spark, tmp_path):
    times = [(1, "10:00"), (1, "10:01"), (2, "10:00"), (2, "10:30")]
    events = [
        make_event(id, customer, time) for id, (customer, time) in enumerate(times)
    ]
    expected = [
        (minutes, 3, 2, 0, 0.0, 0.8, 1 / 3) for minutes in (5, 6, 7, 8, 9, 10, 15)
    ]
    expected += [(minutes, 2, 0, 1, 15.5, 27.1, 15.5) for minutes in (30, 60)]
    result = timeouts.timeout_sweep_summary(
        spark, write_dataset(tmp_path, shop_events=events)
    )
    assert_rows(result, expected)


def test_duration_histogram_by_outcome(spark, tmp_path):
    forty_minute_visit = [f"10:{minute:02}" for minute in range(0, 41, 8)]
    visits = [
        forty_minute_visit,
        [*forty_minute_visit, "10:40:00.000001"],
        ["10:00", "10:00:20"],
        ["10:00"],
    ]
    times = [
        (customer, time) for customer, visit in enumerate(visits) for time in visit
    ]
    data_dir = write_dataset(
        tmp_path, shop_events=[make_event(id, *t) for id, t in enumerate(times)]
    )
    counts = [int(bin in (0, 1, 119)) for bin in range(120)]
    expected = [
        (False, bin, bin / 3, (bin + 1) / 3, n, n / 4) for bin, n in enumerate(counts)
    ]
    expected += [(True, bin, bin / 3, (bin + 1) / 3, 0, None) for bin in range(120)]
    assert_rows(sessions.duration_histogram_by_outcome(spark, data_dir), expected)


def test_referrer_duration_test(spark, shop):
    """Durations 0, 0, 0, 2, 4 and 8 rank 2, 2, 2, 4, 5 and 6; a.example has durations 2 and 8."""
    statistic = 5 * (2 * 1.5**2 + 4 * 0.75**2) / 15.5
    expected = [("a.example", 2, 5.0, 1, statistic), ("(none)", 4, 2.75, 1, statistic)]
    assert_rows(referrers.referrer_duration_test(spark, shop), expected)


def test_score_unusual_sessions(spark, tmp_path):
    """The training sequence is start, view, view, end; the vocabulary is view, end and unknown."""
    events = [
        make_event(1, 1, "2025-03-16T23:59"),
        *[make_event(2, 1, "2025-03-17T00:01")] * 2,
    ]
    events += [make_event(3, 2, "2025-03-17T00:00")]
    events += [
        make_event(4, 1, "2025-03-18T10:00", "new"),
        make_event(5, 1, "2025-03-18T10:00", None),
    ]
    result = predictions.score_unusual_sessions(
        spark, write_dataset(tmp_path, shop_events=events)
    )
    assert_rows(
        result, [(2, 1, 1, -log(2 / 4 * 2 / 5) / 2), (1, 2, 2, log(4 * 3 * 3) / 3)]
    )


def test_search_conversion(spark, tmp_path):
    events = [make_event(1, 1, "10:00", "search", query=" Oak\t LAMP\n")] * 2
    events += [
        make_event(2, 1, "10:00", ADD),
        make_event(3, 1, "10:00", "search", query="oak lamp"),
    ]
    events += [
        make_event(4, 1, "10:08", ORDER),
        make_event(5, 2, "10:00", "search", query="oak lamp"),
    ]
    events += [
        make_event(6, 2, "10:08:01", ORDER),
        make_event(7, 3, "10:00", "search", query="É"),
    ]
    events += [make_event(8, 3, "10:00", "search", query=" ")]
    result = shopping.search_conversion(
        spark, write_dataset(tmp_path, shop_events=events)
    )
    assert_rows(result, [("oak lamp", 3, 2, 1, 2, 1), ("é", 1, 1, 0, 0, 0)])


def test_recommendation_performance(spark, tmp_path):
    click = "visit_related_product"
    event_specs = [
        (ADD, 7, None),
        (click, 5, 1),
        (click, 5, 1),
        (click, 6, 1),
        (click, 7, 1),
    ]
    event_specs += [
        (click, None, 2),
        (ADD, 5, None),
        (ORDER, None, None),
        (ADD, 6, None),
    ]
    events = [
        make_event(id, 1, "10:00", event_type, product=product, position=position)
        for id, (event_type, product, position) in enumerate(event_specs)
    ]
    events += [events[1], make_event(20, 1, "10:09", ADD, product=7)]
    result = shopping.recommendation_performance(
        spark, write_dataset(tmp_path, shop_events=events)
    )
    assert_rows(result, [(click, 1, 4, 3, 2, 0.75)])


@pytest.fixture(scope="module")
def browsing(tmp_path_factory):
    events = [
        make_event(1, 1, "10:00", page="/a?x#y"),
        *[make_event(2, 1, "10:00", page="/a#z")] * 2,
    ]
    events += [
        make_event(3, 1, "10:07", "search", page="/c"),
        make_event(4, 1, "10:14", page="/A"),
    ]
    events += [make_event(5, 1, "11:00", page="/a"), make_event(6, 2, "10:00")]
    return write_dataset(tmp_path_factory.mktemp("browsing"), shop_events=events)


def test_page_engagement(spark, browsing):
    expected = [("/a", 3, 2, 2, 1, 210.0), ("/A", 1, 1, 0, 1, None)]
    assert_rows(navigation.page_engagement(spark, browsing), expected)


def test_page_transitions(spark, browsing):
    expected = [("(start)", "/a", 2, 1.0), ("/A", "(end)", 1, 1.0)]
    expected += [("/a", page, 1, 1 / 3) for page in ("/a", "/A", "(end)")]
    assert_rows(navigation.page_transitions(spark, browsing), expected)


def archive(data_dir, **lines_by_file):
    rows = [
        {"file_name": name, "line": line}
        for name, lines in lines_by_file.items()
        for line in lines
    ]
    return write_dataset(data_dir, event_lines=rows)


def test_json_key_profile(spark, tmp_path):
    # Synthetic test data, including the malformed lines.
    data_dir = archive(
        tmp_path,
        b=['{"id": "x", "type": "t", "event": {"k": 1, "k": "1", "n": {"k": 2}}}'] * 2,
        a=[
            '{"type": "t", "event": {"k": null}}',
            '{"type": 5, "event": {"K ": [], "b": true}}',
        ],
        c=[
            '{"type": "t", "event": {}}',
            '{"event": 1}',
            '],"items":[{"event": {"k": 1}}',
        ],
    )
    expected = [("t", "k", "string", 2, 0.5, "b"), ("t", "n", "object", 2, 0.5, "b")]
    expected += [
        ("t", "k", "null", 1, 0.25, "a"),
        ("(none)", "K ", "array", 1, 1.0, "a"),
    ]
    expected += [("(none)", "b", "boolean", 1, 1.0, "a")]
    assert_rows(quality.json_key_profile(spark, data_dir), expected)


def test_file_quality_report(spark, tmp_path):
    # Synthetic test data, including the malformed lines.
    valid_events = [make_event(1, 0, "10:00", ip="")] * 3 + [
        make_event(None, 1, "10:00")
    ] * 2
    mixed_events = [make_event(2, None, "10:00", ip=None)] * 2 + [
        make_event(3, 1, "10:00", ip=None, timestamp=None)
    ]
    mixed_events += [
        make_event(1, 1, "10:00", timestamp="2025-02-30T10:00:00"),
        make_event(1, 1, "10:00"),
    ]
    data_dir = archive(
        tmp_path,
        a=map(log_line, valid_events),
        b=[" \t", "{", "[]", *map(log_line, mixed_events)],
    )
    expected = [("a", 5, 0, 0, 0, 0, 0, 5, 1), ("b", 8, 1, 2, 2, 1, 1, 1, 0)]
    assert_rows(quality.file_quality_report(spark, data_dir), expected)


def test_delivery_lateness_profile(spark, tmp_path):
    rows = [
        make_event(
            None,
            None,
            "10:00",
            batch_no=1,
            received_at=at("10:00") + timedelta(seconds=delay),
        )
        for delay in (-0.5, 0, 480, 481, 86_400, 86_500)
    ]
    rows.append(
        make_event(1, 1, "10:00", batch_no=2, received_at=at("10:00"), timestamp=None)
    )
    result = quality.delivery_lateness_profile(
        spark, write_dataset(tmp_path, event_batches=rows)
    )
    expected = [
        (1, 6, 0, 1, 3, 1, 480.5, 86_495.0, 86_500.0),
        (2, 1, 1, 0, 0, 0, None, None, None),
    ]
    assert_rows(result, expected)
