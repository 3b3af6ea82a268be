"""Tests for the data left on disk after compaction, erasure and expiration."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from footfall.plans.maintenance import compact_events_table
from tests.support import (
    at,
    make_deliveries,
    make_event,
    collect_sorted_rows,
    write_dataset,
)

HISTORY = [
    make_event(1, 1, "2025-01-29T09:00"),
    make_event(2, 1, "09:58"),
    make_event(3, 1, "10:00", "placed_order"),
    make_event(4, 2, "09:00"),
]


def read_values_on_disk(root_dir, column):
    """Return a column's sorted values from all data files, including unreferenced ones."""
    tables = (pq.ParquetFile(file).read() for file in root_dir.rglob("part-*.parquet"))
    return sorted(
        v for t in tables if column in t.column_names for v in t[column].to_pylist()
    )


def test_compaction_writes_one_file_per_week_and_is_idempotent(spark, tmp_path):
    batches = make_deliveries([make_event(5, 1, "08:00")], [make_event(6, 2, "09:01")])
    data_dir = write_dataset(
        tmp_path / "data", shop_events=HISTORY, event_batches=batches
    )
    output_dir = tmp_path / "out"
    first_report = collect_sorted_rows(
        compact_events_table(spark, data_dir, str(output_dir))
    )
    assert [row[:5] for row in first_report] == [
        (date(2025, 1, 29), 1, 1, 1, 1),
        (date(2025, 2, 5), 5, 2, 3, 2 + 3 + 3 + 1 + 1),
    ]
    # The third file records which delivery claimed each event ID.
    files = set(output_dir.rglob("part-*.parquet"))
    assert first_report[0][5] > first_report[0][6] == len(files) == 3
    assert read_values_on_disk(output_dir, "id") == [1, 2, 3, 4, 5, 5, 6, 6]
    assert read_values_on_disk(output_dir, "batch_no") == [1, 2]

    compact_events_table(spark, data_dir, str(output_dir))
    assert set(output_dir.rglob("part-*.parquet")) == files
