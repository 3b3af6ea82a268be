"""WARC tests using synthetic archives, some of which are intentionally corrupted."""

import gzip
import json
import re
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest

from footfall.llm import warc
from footfall.llm.queries import archived_pages
from footfall.llm.warc_records import page_records, record_pages, resolve_revisits
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, collect_sorted_rows


def record(warc_type, block):
    return b"WARC/1.0\r\nwarc-type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        warc_type,
        len(block),
        block,
    )


def test_pages_round_trip_with_digests_and_duplicates_become_revisits(spark, tmp_path):
    fake_warc_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    htmls = [*EDGE_CASE_TEXTS, fake_warc_header, "long page " * 500_000] * 2
    urls = [
        None,
        "",
        "https://a.example/é x",
        "https://a.example/\r\nPage-ID: 5\r\n\r\n",
    ]
    pages = [(-n, urls[n % 4], html) for n, html in enumerate(htmls)]
    pages += [
        (None, None, "one"),
        (None, None, "no id"),
        (7, None, "tie"),
        (7, None, "tie"),
    ]

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            id
            for id, _, other in pages
            if (other or "") == (html or "") and id is not None
        ]
        canonical_id = min(matching_ids, default=None)
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_rows(archived_pages(spark, write_corpus(tmp_path, pages=pages)), expected)


def test_resolves_revisit_payloads_and_stores_small_duplicates_as_responses(
    spark, tmp_path
):
    pages = [
        (1, "u:1", "large"),
        (2, None, "large"),
        (3, "u: 3", "tiny"),
        (4, "u:4", "tiny"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, pages, "pages"), "payload content first_id record"
    )
    records = page_records(
        pages_df, datetime(2025, 1, 1, tzinfo=UTC), min_revisit_bytes=5
    )
    archive_dir = f"{tmp_path}/seekable archives"
    warc.normalise(
        warc.write_monolithic(records, f"{tmp_path}/100% whole"), archive_dir
    )
    parsed_df = record_pages(
        warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
    )
    resolved_df = resolve_revisits(parsed_df, "payload")
    assert collect_sorted_rows(
        resolved_df, "page_id", "url", "payload", "refers_to"
    ) == [
        (1, "u:1", b"large", None),
        (2, "about:blank", b"large", 1),
        (3, "u:%203", b"tiny", None),
        (4, "u:4", b"tiny", None),
    ]


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    blocks = [b"", Random(1).randbytes(3 * 2**20), record(b"inner", b"\r\n\r\n")]
    records = [record(b"resource", block) for block in blocks]
    monolithic_gzip = gzip.compress(b"".join(records), 1)
    inputs = {
        "a/whole": monolithic_gzip,
        "b/whole": b"".join(gzip.compress(raw_record, 1) for raw_record in records),
        "a/cut": monolithic_gzip[:-20],
        "a/plain": records[0],
        "a/other": gzip.compress(b"not a record"),
        "a/length": gzip.compress(records[2].replace(b"Length: ", b"Length: 1", 1)),
    }
    for name, content in inputs.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)

    paths = warc.list_archives(spark, f"{tmp_path}/in")
    output_dir = tmp_path / "out"
    results = warc.normalise(paths.union(paths), str(output_dir)).collect()
    assert sorted((row.error is None, row.n_records or 0) for row in results) == [
        *[(False, 0)] * 4,
        *[(True, 3)] * 2,
    ]
    assert len(list(output_dir.iterdir())) == 4
    for name in filter(None, (row.archive for row in results)):
        content = (output_dir / name).read_bytes()
        entries = map(json.loads, (output_dir / f"{name}.idx").read_text().splitlines())
        assert [
            gzip.decompress(content[e["offset"] :][: e["length"]]) for e in entries
        ] == records
        assert gzip.decompress(content) == b"".join(records)

    last_entries_df = warc.read_index(spark, str(output_dir)).where(f"offset > {2**20}")
    assert (
        collect_sorted_rows(
            warc.read_records(last_entries_df, str(output_dir)), "payload"
        )
        == [(blocks[2],)] * 2
    )
    with pytest.raises(FileExistsError):
        warc.normalise(paths, str(output_dir))


def test_empty_corpus_returns_no_records(spark, no_corpus):
    assert archived_pages(spark, no_corpus).collect() == []


def test_coalesces_reads_of_adjacent_gzip_members():
    reads, data = [], bytes(range(100))

    def read_at(length, offset):
        reads.append((offset, length))
        return data[offset : offset + length]

    byte_ranges = [(0, 10), (10, 5), (15, 20), (50, 7), (57, 1), (10, 5)]
    members = warc._read_members(
        SimpleNamespace(read_at=read_at), *np.transpose(byte_ranges)
    )
    assert list(members) == [
        data[offset : offset + length] for offset, length in byte_ranges
    ]
    assert reads == [(0, 35), (50, 8), (10, 5)]


def test_duplicate_rows_produce_identical_records(spark):
    pages = table(spark, [(1, None, "a"), (1, None, "a"), (1, None, "b")], "pages")
    records = [
        bytes(row.record) for row in page_records(pages, datetime.now(UTC)).collect()
    ]
    ids = {re.search(b"WARC-Record-ID: (.*)", record)[1] for record in records}
    assert (len(records), len(set(records)), len(ids)) == (3, 2, 2)
