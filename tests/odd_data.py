"""A small synthetic test dataset that consists mostly of edge cases."""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import Record, log_line, nested

# Times just before boundaries: the Unix epoch, midnight on a reset clock, month end, the models'
# cutoff, and the daylight saving time gaps in America and Europe.
START_TIMES = [
    datetime(1969, 12, 31, 23, 52),
    datetime(2000, 12, 31, 23, 59, 40),
    datetime(2025, 2, 10, 9, 58),
    datetime(2025, 2, 28, 23, 30),
    datetime(2025, 3, 9, 1, 52),
    datetime(2025, 3, 16, 23, 52),
    datetime(2025, 3, 30, 1, 52),
]
GAP_SECONDS = [
    0,
    0,
    0,
    1,
    1,
    20,
    20,
    20,
    60,
    60,
    120,
    120,
    300,
    480,
    480,
    600,
    1800,
    2400,
    3600,
]
CUSTOMER_IDS = [7] * 12 + [None] * 8 + [0, -3, 2, 10, 2**62, *range(20, 32)]
EVENT_TYPES = [
    *["page_view"] * 12,
    *["search", "add_product_to_cart", "visit_related_product"] * 4,
    *["placed_order", "remove_product_from_cart", "sign_up_success"] * 2,
    "PLACED_ORDER",
    "",
    None,
]
USER_AGENTS = [
    "Desktop",
    "a PHONE",
    "Tablet phone",
    "RoBot Desktop",
    "Des\u212atop",
    "",
    None,
]
IP_ADDRESSES = [*[f"192.0.2.{n}" for n in range(9)], "2001:db8::1", "", None]
QUERIES = [
    *[
        "lamp",
        " LAMP\t",
        "oak  lamp",
        "oak\r\nlamp",
        "É",
        "e\u0301",
        "\xa0lamp",
        "🎁",
        " ",
        "",
    ],
    *["None", "null", "\\N", '"', 'a,"b"\\', "\r", "#x", None],
]
PAGES = [
    *[
        f"https://shop.example/{name}"
        for name in ("a", "a?x=1", "a#top?", "A", "b", "c", "d", "e")
    ],
    *["https://shop.example/\uffee", "https://shop.example/🎁", "?only", None],
]
REFERRERS = [
    *[None] * 20,
    *[
        "https://a.example",
        "HTTP://A.example:80/x",
        "https://b.example?u=http://c",
        "x://#",
        "",
    ],
    "no url",
]
TIMESTAMP_STRINGS = [
    *[
        "2025-02-29T10:00:00",
        "2024-02-29T10:00:00",
        "2025-01-06T24:00:00",
        "2025-01-06T10:00:60",
    ],
    *[
        "2025-01-06 10:00:00",
        "2025-01-06T10:00:00Z",
        "2025-01-06T10:00:00.",
        "2025-01-06",
    ],
    *[
        "2025-01-06T10:00:00.1",
        "2025-01-06T10:00:00.1234567",
        "2025-01-06T10:00:00\n",
        "",
        None,
    ],
]
EDGE_CASE_LINES = [
    *[
        "",
        " \t",
        "null",
        "42",
        "plain text",
        "[]",
        "{}",
        "{'id': 1}",
        '{"id": 1, "event": null}',
    ],
    *[
        '{"id": "1"}',
        '{"id": 1.5}',
        '{"id": 9223372036854775808}',
        '{"id": 1, "event": "none"}',
    ],
    '{"id": 1}{"id": 2}',
    '{"id": "x", "type": 7, "event": {"k": 1, "k": "twice", "deep": {"a": 1, "a": 2}}}',
    '{"type": "a: \\"b", "event": {"product": "12", "position": 1.5, "flag": true, "s": "{"}}',
]


def _generate_visits(rng: Random, n_visits: int, first_id: int) -> list[Record]:
    rows = []
    for _ in range(n_visits):
        timestamp = rng.choice(START_TIMES)
        customer_id, user_agent, ip = map(
            rng.choice, (CUSTOMER_IDS, USER_AGENTS, IP_ADDRESSES)
        )
        is_bot = rng.random() < 0.04
        for _ in range(110 if is_bot else rng.randint(1, 12)):
            gap_seconds = rng.randint(0, 4) if is_bot else rng.choice(GAP_SECONDS)
            timestamp += timedelta(
                seconds=gap_seconds, microseconds=rng.choice([0, 0, 0, 0, 1, -1])
            )
            rows.append(
                {
                    "event_type": rng.choice(EVENT_TYPES),
                    "timestamp": timestamp if rng.random() < 0.97 else None,
                    "customer_id": customer_id if rng.random() < 0.9 else None,
                    "user_agent": (
                        user_agent if rng.random() < 0.9 else rng.choice(USER_AGENTS)
                    ),
                    "ip": ip,
                    "query": rng.choice(QUERIES),
                    "page": rng.choice(PAGES),
                    "referrer": rng.choice(REFERRERS),
                    "product": rng.choice([None, -1, 0, 1, 2, 3, 2**40]),
                    "position": rng.choice([None, 1, 2]),
                }
            )
    rng.shuffle(rows)
    return [{"id": id, **row} for id, row in enumerate(rows, first_id)]


def _generate_deliveries(rng: Random, history: list[Record]) -> list[Record]:
    new_events = sorted(
        _generate_visits(rng, 40, 10_000),
        key=lambda row: row["timestamp"] or datetime.max,
    )
    batch_numbers = [1, 2, 5, 6]
    rows = [
        {
            **row,
            "batch_no": batch_numbers[index * len(batch_numbers) // len(new_events)],
        }
        for index, row in enumerate(new_events)
    ]
    for late_event in rng.sample(rows, 25):
        late_event["batch_no"] = 6
    overrides = [
        {},
        {"id": None},
        {"customer_id": None},
        {"ip": "9" * 51},
        {"timestamp": START_TIMES[-1]},
    ]
    for redelivered in rng.sample(history + new_events, 40) * 2:
        rows.append(
            {**redelivered, **rng.choice(overrides), "batch_no": rng.choice([2, 6])}
        )
    rows.append({**new_events[0], "id": 99_999, "customer_id": None, "batch_no": 3})
    rng.shuffle(rows)
    return [
        {
            **row,
            "delivery_id": delivery_id,
            "received_at": (row["timestamp"] or START_TIMES[2])
            + timedelta(seconds=rng.choice([-1, 0, 5, 480, 481, 86_400, 86_401])),
        }
        for delivery_id, row in enumerate(rows, -20)
    ]


def _lines(rng: Random) -> list[Record]:
    events = _generate_visits(rng, 30, 20_000)
    for row, text in zip(events, TIMESTAMP_STRINGS * 2, strict=False):
        row["timestamp"] = text
    lines = [*map(log_line, events[:-1]), *EDGE_CASE_LINES, log_line(events[0])[:-9]]
    lines.append(
        f" {json.dumps(nested(events[-1]), ensure_ascii=False, sort_keys=True)}\r"
    )
    rows = [
        (rng.choice(["a.jsonl", "007", "b c/d=%20+é.jsonl"]), text) for text in lines
    ]

    valid_event = {
        **events[-1],
        "customer_id": "7",
        "ip": "",
        "timestamp": START_TIMES[2],
    }
    rows += [
        ("without-id", log_line({**valid_event, "id": None})),
        ("without-id", log_line({**valid_event, "id": 1})),
        ("shares-id", log_line({**valid_event, "id": 2})),
        *[("repeats-id", log_line({**valid_event, "id": 2}))] * 2,
        ("long-type", log_line({**valid_event, "id": 3, "event_type": "x" * 51})),
        ("widest-type", log_line({**valid_event, "id": 4, "event_type": "🎁" * 50})),
        ("only-blank", ""),
    ]
    return [
        {"line_id": n, "file_name": name, "line": line}
        for n, (name, line) in enumerate(rows)
    ]


def _generate_records(rng: Random) -> list[Record]:
    records = [nested(row) for row in _generate_visits(rng, 10, 30_000)]
    for record in records:
        record["id"] = rng.choice([record["id"]] * 3 + [None, 5, 30_000])
        record["type"] = rng.choice([record["type"], "é" * 50, " " * 51])
        fields = record["event"]
        fields["customer-id"] = rng.choice(["0", "", "7", "7" * 255, "7" * 256, None])
        fields["timestamp"] = rng.choice(
            [fields["timestamp"], rng.choice(TIMESTAMP_STRINGS)]
        )
    return [*records, *records[:5], {"id": 1, "type": None, "event": None}]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    rng = Random(seed)
    history = _generate_visits(rng, 90, -10)
    hot_key_event = next(
        r for r in history if r["customer_id"] == 7 and r["ip"] and r["timestamp"]
    )
    with_duplicates = history + rng.sample(history, 40) + [hot_key_event] * 150
    tracked_events = [
        {
            "event_id": row["id"],
            "ts": row["timestamp"],
            "user_id": row["customer_id"],
            "event_type": (
                "purchase" if row["event_type"] == "search" else row["event_type"]
            ),
        }
        for row in with_duplicates
    ]
    return {
        "shop_events": with_duplicates,
        "event_batches": _generate_deliveries(rng, history),
        "event_lines": _lines(rng),
        "event_records": _generate_records(rng),
        "events": tracked_events,
    }
