import csv
import json
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.plans import exports
from footfall.plans.sessions import daily_session_summary
from tests.support import at, make_event, collect_sorted_rows, write_dataset


def list_data_files(folder):
    return sorted(Path(folder).rglob("part-*"))


def test_rerun_overwrites_export(spark, tmp_path):
    old_data_dir = write_dataset(
        tmp_path / "before", shop_events=[make_event(1, 1, "2025-01-01T10:00")]
    )
    new_data_dir = write_dataset(
        tmp_path / "after", shop_events=[make_event(2, 2, "10:00")]
    )
    for job in (
        exports.export_sessionized_csv,
        exports.export_session_documents,
        exports.customer_timeline_export,
        daily_session_summary,
    ):
        (old_row,) = collect_sorted_rows(job(spark, old_data_dir, f"{tmp_path}/out"))
        (new_row,) = collect_sorted_rows(job(spark, new_data_dir, f"{tmp_path}/out"))
        assert old_row != new_row

    for name in ("events_csv", "session_documents"):
        content = "".join(
            file.read_text() for file in list_data_files(tmp_path / "out" / name)
        )
        assert content.count("\n") == 1 and "2025-02-05" in content
    assert pq.read_table(tmp_path / "out" / "timeline")["id"].to_pylist() == [2]


def test_long_session_is_chunked_and_partitioned_by_start_date(spark, tmp_path):
    times = [at("23:00:00.000001") + timedelta(minutes=n) for n in range(201)]
    events = [
        make_event(n, 1, time.isoformat(), query="lamp") for n, time in enumerate(times)
    ]
    exports.export_session_documents(
        spark, write_dataset(tmp_path, shop_events=events), tmp_path
    )

    files = list_data_files(tmp_path / "session_documents")
    assert {file.parent.name for file in files} == {"part=2025-02-05"}
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    documents.sort(key=lambda document: document["chunk_no"])
    assert [len(document["events"]) for document in documents] == [100, 100, 1]
    assert [event for document in documents for event in document["events"]] == [
        {"id": n, "type": "page_view", "time": time.isoformat(), "query": "lamp"}
        for n, time in enumerate(times)
    ]


def test_timeline_is_globally_sorted_in_filename_order(spark, shop_data, tmp_path):
    row_count = exports.customer_timeline_export(
        spark, shop_data, str(tmp_path)
    ).count()
    files = list_data_files(tmp_path / "timeline")
    assert len(files) > 1
    row_numbers = [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert row_numbers == list(range(1, row_count + 1))
