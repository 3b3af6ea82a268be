"""Tests for log parsing and validation. All malformed lines are synthetic."""

import json
from random import Random

from pyspark.sql import functions as F

from footfall.functions.time import parse_event_time
from footfall.operators.cleaning import classify_lines, clean_events, decode_lines
from footfall.operators.constraints import count_constraint_violations
from footfall.plans.quality import clean_identified_events
from footfall.sources.literals import create_single_column_df
from footfall.sources.log_files import LogFolder
from footfall.sources.tables import FolderTable
from tests.support import (
    at,
    make_event,
    create_df,
    log_line,
    nested,
    collect_sorted_rows,
    write_dataset,
    write_log,
)

VALID_LINE = log_line(
    make_event(1, 1234, "07:38:46.290271", "search", query="oak lamp", product=3)
)


def create_lines_df(spark, lines):
    return create_single_column_df(spark, lines, "line string")


def test_each_line_gets_first_matching_outcome(spark):
    bad_time_event = {**make_event(1, 1, "10:00"), "timestamp": "soon"}
    outcomes = {
        "blank": ["", " \t\v\f\r"],
        "malformed": [
            *[
                "\xa0",
                "null",
                "[1]",
                f"[{VALID_LINE}]",
                VALID_LINE[:-1],
                VALID_LINE.replace('"', "'"),
            ],
            *[
                VALID_LINE + VALID_LINE,
                f"{VALID_LINE},{VALID_LINE}",
                f"{VALID_LINE} x",
                f"{VALID_LINE}]}}",
                f"{VALID_LINE},",
            ],
            *['{"id": "1"}', '{"id": 1.0}', '{"id": true}', '{"id": 01}', '{"id": 1,}'],
            *[
                '{"event": []}',
                '{"event": ""}',
                '{"x": NaN}',
                '{"x": "\t"}',
                '{"x": "\\q"}',
            ],
            *[
                '],"items":[{"id":11}',
                f'{VALID_LINE}],"items":[{VALID_LINE}',
                '{}],"items":[{},{"id":11}',
            ],
            *['{"x": 1.5.2}', '{"x": 01.5}', '{"x": 1.}', '{"x": 1e}', '{"x": "12"3}'],
        ],
        "anonymous": [
            "{}",
            '{"event": null}',
            log_line({**bad_time_event, "customer_id": None}),
        ],
        "no_ip": [log_line({**bad_time_event, "ip": None})],
        "bad_time": [
            log_line(bad_time_event),
            log_line({**bad_time_event, "timestamp": None}),
        ],
        "kept": [
            f"  {VALID_LINE}\r",
            log_line(make_event(None, 0, "10:00", ip="")),
            VALID_LINE.replace("{", '{"seal": [1], "corrupt": "no", "items": 2, ', 1),
        ],
    }
    expected = {line: outcome for outcome, lines in outcomes.items() for line in lines}
    assert (
        dict(
            collect_sorted_rows(
                classify_lines(create_lines_df(spark, expected)), "line", "outcome"
            )
        )
        == expected
    )


def test_well_formed_flag_matches_strict_json_parser(spark):
    def is_well_formed(line):
        try:
            record = json.loads(line)
        except ValueError:
            return False
        return (
            isinstance(record, dict)
            and type(record.get("id")) in (int, type(None))
            and isinstance(record.get("event"), dict | None)
        )

    rng = Random(5)
    lines = set()
    for _ in range(3000):
        start = rng.randrange(len(VALID_LINE) + 1)
        replacement = rng.choice([*'{}[]",:\\ 0.e-', "", "null", '"x":', "{}"])
        lines.add(
            VALID_LINE[:start]
            + replacement
            + VALID_LINE[start + rng.choice([0, 0, 1, 9]) :]
        )
    decoded = decode_lines(create_lines_df(spark, lines))
    assert dict(collect_sorted_rows(decoded, "line", "well_formed")) == {
        x: is_well_formed(x) for x in lines
    }


def test_string_fields_accept_any_value_and_numeric_fields_only_integers(spark):
    line = (
        '{"type": true, "event": {"customer-id": 7, "ip": {"v": [4]}, "query": "\\u00e9\\n\\"",'
        ' "page": "first", "page": "last", "product": "12", "position": 3, "other": {"ip": "x"}}}'
    )
    columns = (
        "event_type",
        "customer_id",
        "ip",
        "query",
        "page",
        "product",
        "position",
    )
    assert collect_sorted_rows(
        decode_lines(create_lines_df(spark, [line])), *columns
    ) == [("true", "7", '{"v":[4]}', 'é\n"', "last", None, 3)]


def test_preserves_numeric_literals_in_string_fields(spark):
    numbers = ["12345678901234567890.123", "1e999", "-0.50", "1E+2", "7", "1" * 30]
    expected = {value: value for value in [*numbers, '{"page":1.50,"n":"12"}']}
    expected |= {'"12"': "12", '"a\\": 1.50"': 'a": 1.50'}
    lines = {
        f'{{"event": {{"query" : {value}}}}}': text for value, text in expected.items()
    }
    assert (
        dict(
            collect_sorted_rows(
                decode_lines(create_lines_df(spark, lines)), "line", "query"
            )
        )
        == lines
    )


def test_preserves_numeric_literals_and_strings_in_arrays(spark):
    arrays = [
        "[1.50,1e999,-0.0,7,[12345678901234567890.123]]",
        '["a\\", 1.50]",2.50,"12",{"n":1.10,"m":[1E+2]},true]',
        f"[{'1,' * 20_000}0.10]",
    ]
    lines = {f'{{"event": {{"query": {array}}}}}': array for array in arrays}
    lines['{"event": {"query": [ 1.50 , 2.0e0 ]}}'] = "[1.50,2.0e0]"
    assert (
        dict(
            collect_sorted_rows(
                decode_lines(create_lines_df(spark, lines)), "line", "query"
            )
        )
        == lines
    )

    malformed = [
        "[01.5]",
        "[1.5.2]",
        "[+1.5]",
        "[--1.5]",
        "[1.5,]",
        "[1.5 2.5]",
        "[{1.5: 2}]",
    ]
    decoded = decode_lines(
        create_lines_df(spark, [f'{{"x": {array}}}' for array in malformed])
    )
    assert collect_sorted_rows(decoded.where("well_formed"), "line") == []


def test_preserves_numeric_literals_at_any_depth_under_any_key(spark):
    rng = Random(8)
    numbers = [
        *"1.50 1e999 -0.0 -0 2E-3 0 -17".split(),
        "9" * 19,
        "9" * 2000,
        "0.1" + "0" * 30,
    ]
    fragments = [*'é-:,[]{}"\\ \n7a', "1.50", '":1.0,"', "🎁"]

    def generate_string():
        text = "".join(rng.choices(fragments, k=rng.randrange(4)))
        return json.dumps(text, ensure_ascii=False)

    def generate_tokens(depth):
        kind = rng.randrange(5 if depth else 3)
        if kind < 3:
            return [
                [rng.choice(numbers), generate_string(), rng.choice(["true", "false"])][
                    kind
                ]
            ]
        keys = [
            [generate_string(), ":"] if kind == 3 else []
            for _ in range(rng.randrange(4))
        ]
        inner = [
            token for key in keys for token in (",", *key, *generate_tokens(depth - 1))
        ][1:]
        return ["{", *inner, "}"] if kind == 3 else ["[", *inner, "]"]

    expected = {}
    for _ in range(3000):
        value_tokens = generate_tokens(4)
        spaced = "".join(
            token + rng.choice(["", "", " ", "\t\r"]) for token in value_tokens
        )
        line = f'{{{generate_string()}: 1.0, "event": {{"query": {spaced}, "product": -0}}, "id": -0}}'
        compact = "".join(value_tokens).replace("🎁", r"\uD83C\uDF81")
        expected[line] = json.loads(spaced) if spaced.startswith('"') else compact
    decoded = decode_lines(create_lines_df(spark, expected)).where(
        "id = 0 AND product = 0"
    )
    assert dict(collect_sorted_rows(decoded, "line", "query")) == expected


def test_invalid_product_becomes_null_without_rejecting_line(spark):
    invalid = [
        '{"a":1,"a":2}',
        "[1]",
        "true",
        "1.0",
        "1e2",
        '"12"',
        '"\\u0031"',
        '" 1"',
        str(2**63),
    ]
    expected = dict.fromkeys(invalid) | {"-5": -5, str(2**63 - 1): 2**63 - 1}
    lines = {
        f'{{"event": {{"produc\\u0074": {value}}}}}': n for value, n in expected.items()
    }
    decoded = decode_lines(create_lines_df(spark, lines)).where("well_formed")
    assert dict(collect_sorted_rows(decoded, "line", "product")) == lines


def test_parses_only_valid_iso_timestamps(spark):
    valid = [
        "2024-02-29T23:59:59",
        "2025-03-30T02:30:00.1",
        "1969-12-31T00:00:00.123456",
    ]
    invalid = [
        "2025-02-29T10:00:00",
        "2025-01-06T24:00:00",
        "0000-01-01T00:00:00",
        "2025-01-06",
    ]
    invalid += [
        "2025-01-06T10:00:00Z",
        " 2025-01-06T10:00:00",
        "2025-01-06T10:00:00.1234567",
    ]
    df = create_single_column_df(spark, valid + invalid, "text string")
    parsed = dict(
        collect_sorted_rows(df.select("text", parse_event_time(F.col("text"))))
    )
    assert parsed == {text: at(text) for text in valid} | dict.fromkeys(invalid)


def test_log_reader_includes_source_file_name(spark, tmp_path):
    write_log(tmp_path / "a.jsonl", "", f"    {VALID_LINE}", "   ")
    write_log(tmp_path / "b.jsonl", make_event(2, 5678, "07:17:46.290271"))
    events = clean_events(
        classify_lines(LogFolder(spark, str(tmp_path)).read()), "file_name"
    )
    assert collect_sorted_rows(events, "file_name", "customer_id", "timestamp") == [
        (f"file:{tmp_path}/a.jsonl", "1234", at("07:38:46.290271")),
        (f"file:{tmp_path}/b.jsonl", "5678", at("07:17:46.290271")),
    ]


def test_quarantines_records_with_invalid_timestamps(spark, tmp_path):
    valid_event = make_event(1, "7", "10:00")
    records = [
        valid_event,
        {**valid_event, "id": 2, "timestamp": "soon"},
        {**valid_event, "id": 3, "ip": None},
    ]
    data_dir = write_dataset(
        tmp_path / "data", event_records=list(map(nested, records))
    )
    assert collect_sorted_rows(
        clean_identified_events(spark, data_dir, str(tmp_path)), "id"
    ) == [(1,)]
    rejected = FolderTable(spark, f"{tmp_path}/rejected_records").read()
    assert collect_sorted_rows(rejected, "id", "timestamp_text", "reason") == [
        (2, "soon", "bad_time")
    ]


def test_32_bit_key_constraint_flags_out_of_range_ids(spark):
    ids = (-(2**31) - 1, -(2**31), 2**31 - 1, 2**31)
    events = create_df(spark, [make_event(id, 1, "10:00") for id in ids])
    assert collect_sorted_rows(count_constraint_violations(events)) == []
    assert collect_sorted_rows(count_constraint_violations(events, id_bits=32)) == [
        (ids[0], "id_out_of_range", 1),
        (ids[-1], "id_out_of_range", 1),
    ]
