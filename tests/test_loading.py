"""Test the pipeline from raw logs to stored events and published metrics. Malformed lines are synthetic."""

import json

import pytest

from footfall import LogFolder
from footfall.cli import main
from footfall.sources.database import get_configured_table
from footfall.sources.tables import FolderTable
from footfall.store.landing import LandingZone
from tests.support import (
    make_event,
    read_table,
    collect_sorted_rows,
    write_log,
)

METRICS = {
    "median_visits_before_order": 2.0,
    "median_session_duration_minutes_before_order": 4.0,
}
SESSION_IDS = [(1, 1), (2, 1), (3, 2), (4, 2)]


@pytest.fixture
def source(tmp_path):
    log_dir = tmp_path / "logs"
    invalid_timestamp_event = {**make_event(8, 7, "10:00"), "timestamp": "soon"}
    write_log(
        log_dir / "a.jsonl",
        make_event(1, 7, "10:00"),
        "",
        '{"id": 5',
        make_event(6, None, "10:01"),
    )
    write_log(
        log_dir / "b.jsonl",
        make_event(2, "7", "10:06"),
        make_event(3, 7, "10:20"),
        invalid_timestamp_event,
    )
    write_log(log_dir / "c.jsonl", make_event(4, 7, "10:22", "placed_order"))
    write_log(
        log_dir / "refused.jsonl",
        make_event(9, 7, "10:13"),
        make_event(None, 8, "10:00"),
    )
    return log_dir


@pytest.fixture
def target(tmp_path):
    return tmp_path / "warehouse"


def run_cli(*args):
    return main([str(arg) for arg in args])


def test_cli_fails_on_missing_source_or_table(spark, tmp_path, target):
    assert run_cli("run", "--source", tmp_path / "absent", "--target", target) == 1
    assert run_cli("report", "--target", target) == 1
    assert not target.exists()
    commands = ("create", "report", "drop", "report")
    assert [run_cli(command, "--target", target) for command in commands] == [
        0,
        0,
        0,
        1,
    ]


def test_cli_exports_stored_events_to_csv_and_database(
    spark, source, target, tmp_path, capsys
):
    run_cli("load", "--source", source, "--target", target)
    assert run_cli("export-csv", "--target", target) == 0
    assert spark.read.csv(capsys.readouterr().out.strip()).count() == 4

    jdbc_table = get_configured_table(spark, local_folder=str(tmp_path))
    spark.conf.set("spark.footfall.jdbc.url", jdbc_table.url)
    try:
        assert [run_cli("export-database", "--target", target) for _ in range(2)] == [
            0,
            0,
        ]
        assert (
            run_cli("drop-from-database")
            == run_cli("export-database", "--target", target)
            == 0
        )
        assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
            "4",
            "0",
            "4",
        ]
        assert run_cli("report-database", "--target", target) == 0
        assert json.loads(capsys.readouterr().out) == METRICS
        assert run_cli("report-database", "--target", target, "--table", "absent") == 1
    finally:
        spark.conf.unset("spark.footfall.jdbc.url")
    assert collect_sorted_rows(jdbc_table.read(), "id", "session_id") == SESSION_IDS


def test_timeout_study_respects_range_and_logs_skipped_lines(
    spark, source, target, caplog
):
    run_cli(
        "study",
        "--source",
        source,
        "--target",
        target,
        "--min-timeout",
        6,
        "--max-timeout",
        7,
    )
    histograms = FolderTable(spark, f"{target}/histograms").read()
    assert collect_sorted_rows(
        histograms.groupBy("series", "timeout_minutes").sum("n")
    ) == [
        ("duration", 6, 4),
        ("duration", 7, 2),
        ("gap", 0, 4),
    ]
    assert "Skipped 2 unusable lines" in caplog.text


def test_cli_runs_job_by_name(spark, odd_data, target, capsys):
    run_cli(
        "job", "--name", "duration_histogram", "--data", odd_data, "--target", target
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 120


def test_landing_skips_committed_files_and_reprocesses_uncommitted_file(
    spark, source, target
):
    logs = LogFolder(spark, str(source))
    landing = LandingZone(logs, str(target))
    assert landing.run(max_files=1) == 1
    landing.write(landing.pending(1))
    assert collect_sorted_rows(landing.events.read(), "id") == [(1,), (2,), (3,)]

    # Modify the committed file so that reprocessing it would change the output.
    write_log(source / "a.jsonl", make_event(99, 7, "10:00"))
    resumed_landing = LandingZone(logs, str(target))
    assert (resumed_landing.run(), resumed_landing.run()) == (3, 0)
    assert collect_sorted_rows(resumed_landing.events.read(), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
        (None,),
    ]
    assert collect_sorted_rows(resumed_landing.report(), "lines", "landed_events") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 1),
    ]
