"""Loads after erasure or expiry must not restore deleted data or silently drop rows."""

import pytest
from footfall.operators.constraints import ConstraintError
from footfall.sources.literals import create_single_column_df
from footfall.store.deliveries import get_delivery_outcomes, merge_delivery
from footfall.store.event_table import EventTable
from footfall.store.events import append_checked, merge_events, to_storage_format
from footfall.store.retention import erase_customers, expire_sessions
from tests.support import (
    at,
    make_deliveries,
    make_event,
    create_df,
    collect_sorted_rows,
)

CUTOFF = at("12:00")
HISTORY = [
    make_event(1, 1, "09:00"),
    make_event(2, 1, "11:55"),
    make_event(3, 1, "12:01"),
    make_event(4, 2, "13:00"),
    make_event(5, 3, "11:57"),
]
RETAINED = [(2, 2), (3, 2)]


def erase(table, *customer_ids):
    erase_customers(
        create_single_column_df(table.spark, customer_ids, "customer_id bigint"), table
    )


def read_session_ids(table):
    return collect_sorted_rows(table.read(), "id", "session_id")


@pytest.fixture
def table(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    table.store(to_storage_format(create_df(spark, HISTORY)))
    erase(table, 2)
    expire_sessions(table, CUTOFF)
    return table


def test_each_delivered_row_gets_first_matching_outcome(spark, table):
    cases = [
        (make_event(2, 2, "13:00"), "erased", None),
        (make_event(10, 2, "13:00"), "erased", None),
        (make_event(10, 1, "13:00"), "duplicate", None),
        (make_event(3, 1, "08:00"), "duplicate", None),
        (make_event(1, 1, "09:00"), "expired", None),
        (make_event(11, 1, "09:00:00.000001"), "too_old", None),
        (make_event(12, 4, "11:59"), "too_old", None),
        (make_event(None, 1, "13:00"), "null_id", None),
        # Event 13 joins the retained session only because event 14 bridges the gap.
        (make_event(13, 1, "11:40"), "stored", 2),
        (make_event(14, 1, "11:47"), "stored", 2),
        (make_event(15, 1, "11:58"), "stored", 2),
        # Three minutes after an expired session, which can no longer be extended.
        (make_event(16, 3, "12:00"), "stored", 2),
    ]
    summaries = collect_sorted_rows(table.expired.read())
    delivery = create_df(
        spark, make_deliveries([row for row, *_ in cases]), "event_batches"
    )
    merge_delivery(table, delivery)
    outcomes = collect_sorted_rows(
        get_delivery_outcomes(table, delivery), "delivery_id", "outcome", "session_id"
    )
    assert outcomes == [(n, *expected) for n, (_, *expected) in enumerate(cases)]
    assert collect_sorted_rows(table.expired.read()) == summaries

    version = table.version
    merge_delivery(table, delivery)
    assert table.version == version


def test_replaying_history_does_not_restore_erased_or_expired_rows(spark, table):
    history = create_df(spark, HISTORY)
    with pytest.raises(ConstraintError, match="^erased: 1 rows, expired: 2 rows$"):
        append_checked(table, to_storage_format(history.where("id NOT IN (2, 3)")))
    table.drop()
    reopened = EventTable(spark, table.path)
    reopened.store(to_storage_format(history))
    assert read_session_ids(reopened) == RETAINED
    withheld = collect_sorted_rows(reopened.withheld.read(), "id", "reason")
    assert withheld == [(1, "expired"), (4, "erased"), (5, "expired")]


def test_erasure_and_expiry_on_empty_table_apply_to_later_loads(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    table.create()
    erase(table, 2)
    expire_sessions(table, CUTOFF)
    expire_sessions(table, at("08:00"))
    merge_events(table, create_df(spark, HISTORY))
    assert read_session_ids(table) == [(2, 1), (3, 1)]


def test_load_after_interrupted_expiry_does_not_double_count_sessions(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_, **__):
        raise InterruptedError

    table = EventTable(spark, str(tmp_path))
    table.store(to_storage_format(create_df(spark, HISTORY[:3])))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(EventTable, "commit", fail_commit)
        expire_sessions(table, CUTOFF)
    merge_events(table, create_df(spark, [make_event(6, 1, "15:00")]))
    assert collect_sorted_rows(table.sessions(), "session_id", "events") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    expire_sessions(table, CUTOFF)
    assert read_session_ids(table) == [*RETAINED, (6, 3)]
