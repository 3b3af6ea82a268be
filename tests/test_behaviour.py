"""Edge cases of the analytics operators, tested on small inputs with hand-computed results."""

from datetime import date

from footfall import session_table
from footfall.operators import (
    customers,
    paths,
    quality,
    referrers,
    searches,
    shopping,
    traffic,
    visitors,
)
from footfall.sources.literals import create_literal_df
from tests.support import assert_rows, at, make_event, create_df, collect_sorted_rows

VIEW, ORDER = "page_view", "placed_order"
ADD = "add_product_to_cart"
REMOVE = "remove_product_from_cart"


def make_visits(*sequences):
    """Build one customer's events per event type sequence. Timestamps tie, so ids set the order."""
    steps = [
        (customer, event_type)
        for customer, sequence in enumerate(sequences)
        for event_type in sequence
    ]
    return [
        make_event(id, customer, "10:00", event_type)
        for id, (customer, event_type) in enumerate(steps)
    ]


def test_funnel_requires_stages_in_order(spark):
    events = make_visits(
        [ADD, VIEW, ORDER], [VIEW, ORDER, ADD], [ORDER, VIEW, None, ADD, ORDER], [ADD]
    )
    funnel = shopping.compute_funnel(create_df(spark, events)).drop("event_type")
    first_session_rows = [
        ("first", 1, 3, 3 / 4),
        ("first", 2, 2, 2 / 3),
        ("first", 3, 1, 1 / 2),
    ]
    assert_rows(
        funnel,
        first_session_rows + [("returning", stage, 0, None) for stage in (1, 2, 3)],
    )


def test_cart_deduplicates_products_and_persists_across_sessions(spark):
    timeline = {
        "09:00": REMOVE,
        "10:00": ADD,
        "10:01": REMOVE,
        "11:00": ADD,
        "12:00": ADD,
    }
    timeline |= {"13:00": ORDER, "14:00": REMOVE, "15:00": ADD}
    events = [
        make_event(id, 1, time, action, product=5)
        for id, (time, action) in enumerate(timeline.items())
    ]
    outcomes = shopping.outcomes_by_product(
        shopping.build_cart_entries(create_df(spark, events * 2))
    )
    assert outcomes.first().asDict() == {
        "product": 5,
        "entries": 3,
        "ordered": 1,
        "removed": 1,
        "left_in_cart": 1,
        "median_minutes_to_order": 120.0,
    }


def test_other_events_extend_session_between_searches(spark):
    events = [
        make_event(1, 1, "10:00", "search", query="Oak  lmap "),
        make_event(2, 1, "10:07"),
        make_event(3, 1, "10:14", "search", query=" "),
        make_event(4, 1, "10:21", "search", query="oak lamp"),
        make_event(5, 1, "10:30", "search", query="kettle"),
    ]
    assert collect_sorted_rows(
        searches.count_query_reformulations(create_df(spark, events))
    ) == [("oak lmap", "oak lamp", 1, 1, 1)]


def test_pattern_counts_once_per_session_and_requires_distinct_events(spark):
    events = create_df(spark, make_visits("abab", "ab", "ba", "a") * 2)
    patterns = paths.frequent_sequences(events, min_support=0.5)
    assert collect_sorted_rows(patterns, "pattern", "sessions") == [
        ("a>b", 2),
        ("b>a", 2),
    ]


def test_top_paths_collapse_consecutive_repeats_and_break_ties_lexicographically(spark):
    top = paths.top_paths(
        create_df(spark, make_visits("aab", "abb", "c", ["b", None, None])), n=2
    )
    assert collect_sorted_rows(top, "path_rank", "path", "share") == [
        (1, "a>b", 0.5),
        (2, "b>(none)", 0.25),
    ]


def test_sessions_sharing_a_boundary_count_as_concurrent(spark):
    spans = {1: ("10:50", "10:55"), 2: ("10:55", "11:00"), 3: ("11:30", "11:30")}
    events = [
        make_event(0, customer, time)
        for customer, span in spans.items()
        for time in span
    ]
    assert collect_sorted_rows(
        traffic.hourly_concurrency(session_table(create_df(spark, events)))
    ) == [
        (at("10:00"), 2, 2, at("10:55")),
        (at("11:00"), 2, 1, at("11:00")),
    ]


def test_session_ending_at_midnight_also_counts_on_next_date(spark):
    sessions = session_table(
        create_df(
            spark, [make_event(1, 1, "23:55"), make_event(2, 1, "2025-02-06T00:00")]
        )
    )
    assert collect_sorted_rows(traffic.session_minutes_by_date(sessions)) == [
        (date(2025, 2, 5), 1, 0, 1, 5.0),
        (date(2025, 2, 6), 1, 1, 0, 0.0),
    ]


def test_rolling_window_includes_days_without_events(spark):
    active_days = [(1, 1), (2, 1), (2, 7), (3, 8)]
    events = [
        make_event(0, customer, f"2025-02-0{day}T10:00")
        for customer, day in active_days
    ]
    counts = collect_sorted_rows(
        customers.count_rolling_active_customers(
            create_df(spark, events), windows=(1, 7)
        )
    )
    assert [(day.day, *rest) for day, *rest in counts] == [
        (1, 2, 2),
        (7, 1, 2),
        (8, 1, 2),
    ]


def test_each_purchase_ends_an_attribution_journey(spark):
    events = [
        make_event(1, 1, "10:00", referrer="https://A.example:8080/x"),
        make_event(2, 1, "11:00", ORDER, referrer="no url"),
        make_event(3, 1, "12:00", ORDER, referrer="https://a.example"),
        make_event(4, 1, "13:00", referrer="https://later.example"),
    ]
    attribution = referrers.touch_attribution(
        referrers.sessions_with_referrer(create_df(spark, events))
    )
    assert collect_sorted_rows(attribution) == [
        ("(none)", 0, 1, 0.5),
        ("a.example", 2, 1, 1.5),
    ]


def test_anonymous_events_are_stitched_to_next_login_in_visit(spark):
    visit = {
        "09:00": None,
        "10:00": None,
        "10:08": None,
        "10:16": 7,
        "10:17": 8,
        "10:18": None,
    }
    events = [
        make_event(id, customer, time)
        for id, (time, customer) in enumerate(visit.items())
    ]
    stitched = visitors.stitch_to_logins(create_df(spark, events))
    assert collect_sorted_rows(stitched, "id", "customer_id", "login_id") == [
        (1, 7, 3),
        (2, 7, 3),
    ]


def test_bot_detection_ignores_duplicate_events(spark):
    bot_events = [
        make_event(id, None, f"10:00:{id:02}", user_agent="RoBOT") for id in range(30)
    ]
    human_events = [make_event(id, 1, "10:00") for id in range(100, 129)] * 5
    result = visitors.detect_automated_visits(
        create_df(spark, bot_events + human_events)
    )
    assert collect_sorted_rows(
        result, "events", "mean_gap_seconds", "declared_bot"
    ) == [(30, 1.0, True)]


def test_audit_detects_incorrectly_merged_or_split_sessions(spark):
    session_ids = {
        "08:00": 1,
        "09:00": 1,
        "10:00": 2,
        "10:01": 3,
        "10:02": 3,
        "11:00": 4,
    }
    stored = create_literal_df(
        spark,
        [("7", at(time), session_id) for time, session_id in session_ids.items()],
        "customer_id string, timestamp timestamp_ntz, session_id bigint",
    )
    assert collect_sorted_rows(quality.find_misnumbered_sessions(stored)) == [
        ("7", 1, 2, 2, 0),
        ("7", 2, 1, 1, 2),
        ("7", 3, 2, 1, 1),
    ]
