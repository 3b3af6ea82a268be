import pytest
from pyspark.sql import functions as F

from footfall import identified, look_around, session_table, sessionize
from footfall.operators import timeline
from footfall.operators.measures import any_event, first_non_null, last_non_null, total
from footfall.operators.sessions import sessions_by_timeout
from footfall.sources.dataset import read_shop_events
from tests import brute_force
from tests.support import assert_rows, at, make_event, create_df, collect_sorted_rows


@pytest.fixture
def events(spark, odd_data):
    return identified(read_shop_events(spark, odd_data))


def test_sessionize_supports_custom_key_and_timestamp_columns(spark):
    times_by_user = {
        "ann": ("10:00", "10:05", "10:15"),
        None: ("09:00", "09:05", "09:20"),
    }
    rows = [(user, at(time)) for user, times in times_by_user.items() for time in times]
    clicks = spark.createDataFrame(
        [*rows, ("ann", None)], "user string, seen timestamp_ntz"
    )
    expected = [
        (*row, session_id)
        for row, session_id in zip(rows, (1, 1, 2, 1, 1, 2), strict=True)
    ]
    assert_rows(sessionize(clicks, keys=["user"], ts="seen"), expected)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam", "Asia/Kathmandu"])
def test_sessions_are_independent_of_spark_time_zone(spark, zone):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.session.timeZone", zone)
    times = ["2025-03-30T01:58", "2025-03-30T02:04", "2025-03-30T03:02"]
    events = create_df(
        spark_session, [make_event(n, 1, time) for n, time in enumerate(times)]
    )
    assert collect_sorted_rows(
        session_table(events), "session_id", "duration_minutes"
    ) == [(1, 6.0), (2, 0.0)]


@pytest.mark.parametrize("seconds", [30, 480, 3600])
def test_sessions_match_spark_session_window(events, seconds):
    window = F.session_window("timestamp", f"{seconds} seconds")
    expected = events.groupBy("customer_id", window).agg(
        F.min("timestamp"), F.count("*")
    )
    sessions = session_table(events.repartition(5), seconds / 60)
    assert collect_sorted_rows(
        sessions, "customer_id", "session_start", "events"
    ) == collect_sorted_rows(expected.drop("session_window"))


def test_sessions_by_timeout_matches_individual_runs(events):
    combined_df = sessions_by_timeout(events, [30, 2, 8])
    for timeout in (2, 8, 30):
        timeout_df = combined_df.where(F.col("timeout_minutes") == timeout).drop(
            "timeout_minutes"
        )
        assert collect_sorted_rows(timeout_df) == collect_sorted_rows(
            session_table(events, timeout)
        )


def test_sessionize_overwrites_existing_session_ids(events):
    assert collect_sorted_rows(
        sessionize(sessionize(events, 1))
    ) == collect_sorted_rows(sessionize(events))


def test_accepts_zero_timeout_and_rejects_negative_timeout(events):
    distinct_timestamps = events.select("customer_id", "timestamp").distinct()
    assert collect_sorted_rows(
        session_table(events, 0), "customer_id", "session_end"
    ) == collect_sorted_rows(distinct_timestamps)
    with pytest.raises(ValueError, match="negative"):
        sessionize(events, -1)


@pytest.mark.parametrize("across_sessions", [False, True])
def test_look_around_aggregates_across_time_buckets(events, odd_data, across_sessions):
    referrer = F.col("referrer")
    result = look_around(
        events,
        earlier={
            "before": last_non_null(referrer),
            "rows_before": total(F.col("copies")),
        },
        later={
            "after": first_non_null(referrer),
            "more": any_event(referrer.isNotNull()),
        },
        only=F.col("product").isNotNull(),
        across_sessions=across_sessions,
    )

    timelines = brute_force.load_customer_timelines(odd_data).values()
    expected = set()
    for event_group in (
        timelines if across_sessions else brute_force.all_sessions(odd_data)
    ):
        rows = [row for row in event_group if row["product"] is not None]
        ids = [row["id"] for row in rows]
        for id in ids:
            first_index = ids.index(id)
            before, after = (
                [row["referrer"] for row in frame_rows if row["referrer"] is not None]
                for frame_rows in (
                    rows[:first_index],
                    rows[first_index + ids.count(id) :],
                )
            )
            expected.add(
                (id, [None, *before][-1], first_index, [*after, None][0], bool(after))
            )
    assert_rows(result.select("id", "before", "rows_before", "after", "more"), expected)


def test_heavily_duplicated_row_is_expanded_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(timeline, "COPIES_PER_PARCEL", 10)
    gaps = timeline.event_gaps(
        create_df(
            spark, [make_event(1, 1, "10:00"), *[make_event(2, 1, "10:01")] * 205]
        )
    )
    assert collect_sorted_rows(gaps.groupBy("gap_minutes").count()) == [
        (0.0, 204),
        (1.0, 1),
        (None, 1),
    ]
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                gaps.groupBy(F.spark_partition_id()).count()
            )
        )
        < 100
    )
