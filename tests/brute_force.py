"""Pure-Python reference sessionization for verifying jobs that can't be expressed in SQL."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import timedelta

from tests.support import Record, read_table

Session = list[Record]


def is_identified(row: Record) -> bool:
    return None not in (row["customer_id"], row["ip"], row["timestamp"])


def load_customer_timelines(
    data_dir: str, distinct: bool = False
) -> dict[int, list[Record]]:
    rows = list(filter(is_identified, read_table(data_dir, "shop_events")))
    if distinct:
        rows = {row["id"]: row for row in rows}.values()
    by_customer = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["timestamp"], row["id"])):
        by_customer[row["customer_id"]].append(row)
    return by_customer


def sessions_by_customer(
    data_dir: str, distinct: bool = False
) -> dict[int, list[Session]]:
    by_customer = {}
    for customer_id, (first, *rest) in load_customer_timelines(
        data_dir, distinct
    ).items():
        sessions = by_customer[customer_id] = [[first]]
        for row in rest:
            if row["timestamp"] - sessions[-1][-1]["timestamp"] > timedelta(minutes=8):
                sessions.append([])
            sessions[-1].append(row)
    return by_customer


def all_sessions(data_dir: str, distinct: bool = False) -> list[Session]:
    return [
        session
        for sessions in sessions_by_customer(data_dir, distinct).values()
        for session in sessions
    ]


def compute_session_ids(rows: Iterable[Record]) -> dict[int, int]:
    """Map each event id to its session id. Event ids must be unique."""
    session_ids = {}
    last_seen = {}
    session_counts = Counter()
    for row in sorted(rows, key=lambda row: row["timestamp"]):
        customer_id = row["customer_id"]
        timestamp = row["timestamp"]
        if customer_id not in last_seen or timestamp - last_seen[
            customer_id
        ] > timedelta(minutes=8):
            session_counts[customer_id] += 1
        session_ids[row["id"]], last_seen[customer_id] = (
            session_counts[customer_id],
            timestamp,
        )
    return session_ids


def is_order(row: Record) -> bool:
    return row["event_type"] == "placed_order"


def duration_minutes(session: Session) -> float:
    return (session[-1]["timestamp"] - session[0]["timestamp"]) / timedelta(minutes=1)


def viewed_pages(session: Session) -> list[str]:
    views = [
        row
        for row in session
        if row["event_type"] == "page_view" and row["page"] is not None
    ]
    return [re.split("[?#]", row["page"])[0] for row in views]


def host(session: Session) -> str:
    hosts = (
        re.split("[/:?#]", (row["referrer"] or "").partition("://")[2])[0]
        for row in session
    )
    return next(filter(None, hosts), "(none)").lower()
