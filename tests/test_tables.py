"""Tests for the event storage backends (folder, catalog, database) and job working directories."""

from contextlib import ExitStack
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from footfall.operators.constraints import ConstraintError
from footfall.operators.order_metrics import order_metrics, stored_order_sessions
from footfall.schema import STORED_EVENTS_SCHEMA
from footfall.sources.catalog import CatalogTable, temporary_database
from footfall.sources.database import DatabaseTable, get_configured_table
from footfall.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from footfall.sources.tables import FolderTable
from footfall.store.event_table import EventTable
from footfall.store.events import append_checked, to_storage_format
from footfall.vocabulary import MEDIAN_MINUTES, MEDIAN_VISITS
from tests.support import at, make_event, create_df, collect_sorted_rows

ROWS = [
    make_event(1, 123, "10:00:00.000001", "PAGE_VIEW", page="/home", ip="🎁" * 50),
    make_event(
        2**62, 0, "2025-03-30T02:30", None, ip="", query=" é🎁\n" * 20_000, referrer=""
    ),
]


def create_stored_events_df(spark, rows):
    return to_storage_format(create_df(spark, rows))


@pytest.fixture(params=["folder", "catalog", "database"])
def table(request, spark, tmp_path):
    with ExitStack() as stack:
        if request.param == "folder":
            yield EventTable(spark, str(tmp_path))
        elif request.param == "catalog":
            yield CatalogTable(
                spark, f"{stack.enter_context(temporary_database(spark))}.events"
            )
        else:
            yield get_configured_table(spark, local_folder=str(tmp_path))


def test_create_and_drop_are_idempotent(spark, table):
    table.drop()
    assert not table.exists()
    table.create()
    assert table.read().schema.simpleString() == STORED_EVENTS_SCHEMA.simpleString()
    table.append(create_stored_events_df(spark, ROWS))
    table.create()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        create_stored_events_df(spark, ROWS)
    )
    table.drop()
    assert not table.exists()
    table.create()
    assert table.read().count() == 0


def test_order_metrics_support_all_backends(spark, table):
    session_events = [
        make_event(1, 7, "10:00"),
        make_event(2, 7, "10:01:30", "placed_order"),
    ]
    append_checked(table, create_stored_events_df(spark, session_events))
    metrics = order_metrics(stored_order_sessions(table.read()))
    assert collect_sorted_rows(metrics, MEDIAN_VISITS, MEDIAN_MINUTES) == [(1.0, 1.5)]


def test_rejected_load_writes_no_rows_and_reports_violations(spark, table):
    append_checked(table, create_stored_events_df(spark, ROWS))
    incoming_rows = [make_event(id, 1, "11:00") for id in (1, 3, 4, 4, None)]
    incoming_rows += [make_event(5, 1, "11:00", "x" * 51, ip=" " * 51)]
    with pytest.raises(ConstraintError) as exc_info:
        append_checked(table, create_stored_events_df(spark, incoming_rows))
    assert exc_info.value.violations == {
        "already_stored": 1,
        "duplicate_id": 2,
        "event_type_too_long": 1,
        "ip_too_long": 1,
        "null_id": 1,
    }
    assert table.read().count() == 2


def test_failed_append_writes_no_rows(spark, table):
    table.create()
    events_df = create_stored_events_df(
        spark, [make_event(id, id, "10:00") for id in range(40)]
    ).repartition(4)
    failing_page_expr = F.when(
        F.col("id") == 7, F.raise_error("made-up failure")
    ).otherwise("/")
    with pytest.raises(Exception, match="made-up failure"):
        table.append(events_df.withColumn("page", failing_page_expr))
    assert table.read().count() == 0


def test_create_raises_for_invalid_target(spark, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Py4JJavaError):
        EventTable(spark, f"{tmp_path}/file/events").create()
    with pytest.raises(AnalysisException):
        CatalogTable(spark, "no_such_database.events").create()
    with pytest.raises(Py4JJavaError):
        DatabaseTable(spark, "jdbc:nothing://nowhere").create()


def test_create_rejects_existing_catalog_table_with_different_schema(spark):
    with temporary_database(spark) as database:
        spark.range(3).write.saveAsTable(f"{database}.events")
        with pytest.raises(TypeError):
            CatalogTable(spark, f"{database}.events").create()


def test_database_enforces_primary_key_and_length_constraints(spark, tmp_path):
    table = get_configured_table(spark, local_folder=str(tmp_path))
    table.create()
    for invalid_row in (
        make_event(1, 1, "11:00"),
        make_event(9, 1, "11:00", ip="🎁" * 51),
    ):
        with pytest.raises(Py4JJavaError):
            table.append(create_stored_events_df(spark, [*ROWS, invalid_row]))
    assert table.read().count() == 0


def test_rejects_id_out_of_range_for_existing_table(spark, tmp_path):
    get_configured_table(spark, "narrow", str(tmp_path)).create(key_bits=32)
    table = get_configured_table(spark, "narrow", str(tmp_path))
    with pytest.raises(ConstraintError, match="^id_out_of_range: 1 rows$"):
        append_checked(table, create_stored_events_df(spark, ROWS))
    append_checked(
        table, create_stored_events_df(spark, [make_event(2**31 - 1, 1, "10:00")])
    )
    assert collect_sorted_rows(table.read(), "id") == [(2**31 - 1,)]


@pytest.mark.parametrize(
    "zone", ["Europe/Amsterdam", "Australia/Lord_Howe", "America/Havana"]
)
def test_database_timestamps_are_independent_of_jvm_time_zone(
    spark, tmp_path, request, zone
):
    time_zone_class = spark._jvm.java.util.TimeZone
    request.addfinalizer(
        partial(time_zone_class.setDefault, time_zone_class.getDefault())
    )
    time_zone_class.setDefault(time_zone_class.getTimeZone(zone))
    dst_gap_times = [
        "2025-03-30T02:30:00.000001",
        "2025-10-05T02:05:09",
        "2025-03-09T00:00",
    ]
    times = [
        *dst_gap_times,
        "2025-10-26T00:30",
        "2025-10-26T02:30",
        "1969-12-31T23:59:59.5",
    ]
    events_df = create_stored_events_df(
        spark, [make_event(id, 1, time) for id, time in enumerate(times)]
    )
    table = get_configured_table(spark, local_folder=str(tmp_path))
    append_checked(table, events_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(events_df)


def test_deduplicates_rows_staged_twice_by_task_retry(spark, tmp_path, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, name, properties):
        monkeypatch.undo()
        for _ in range(2):
            original_jdbc(writer, url, name, "append", properties)

    table = get_configured_table(spark, local_folder=str(tmp_path))
    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    append_checked(table, create_stored_events_df(spark, ROWS))
    assert table.read().count() == len(ROWS)


def test_jdbc_settings_are_read_from_spark_conf(spark):
    spark_session = spark.newSession()
    with pytest.raises(RuntimeError, match="spark.footfall.jdbc.url"):
        get_configured_table(spark_session)
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.example/shop",
        "user": "loader",
        "password": "made-up",
    }
    for name, value in settings.items():
        spark_session.conf.set(f"spark.footfall.jdbc.{name}", value)
    table = get_configured_table(spark_session)
    assert {"url": table.url, **table.properties} == settings
    assert "made-up" not in repr(table)


def open_id_table(spark, path):
    return FolderTable(spark, path, "id bigint", partition_by=F.expr("id div 3"))


class TestFolderTable:
    @pytest.fixture
    def numbers(self, spark, tmp_path):
        table = open_id_table(spark, str(tmp_path))
        table.append(spark.range(6))
        return table

    def test_is_read_only_when_opened_without_schema(self, spark, numbers):
        table = FolderTable(spark, numbers.path)
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(spark.range(6))
        with pytest.raises(PermissionError):
            table.replace(table.read())

    def test_reads_use_snapshot_isolation(self, spark, numbers):
        snapshot_df = numbers.read()
        numbers.replace(spark.range(100, 101))
        assert (snapshot_df.count(), numbers.read().count()) == (6, 1)

    def test_update_rewrites_only_partitions_with_deleted_rows(self, spark, numbers):
        (unchanged_dir,), (replaced_dir,) = numbers.folders(["0"]), numbers.folders(
            ["1"]
        )
        numbers.update(spark.range(4, 5), spark.range(9, 10), ["id"])
        assert collect_sorted_rows(numbers.read()) == [
            (0,),
            (1,),
            (2,),
            (3,),
            (5,),
            (9,),
        ]
        assert numbers.folders(["0"]) == [unchanged_dir]
        assert numbers.unused_folders() == [replaced_dir]

    def test_append_is_idempotent_per_position(self, spark, numbers):
        for position in [(0, 2), (0, 2), (0, 1), (1, 1)]:
            open_id_table(spark, numbers.path).append(spark.range(1), position)
        assert FolderTable(spark, numbers.path).read().count() == 8

    def test_rejects_writer_with_stale_snapshot(self, spark, numbers):
        open_id_table(spark, numbers.path).append(spark.range(1))
        with pytest.raises(FileExistsError):
            numbers.replace(spark.range(0))
        with pytest.raises(FileExistsError):
            numbers.vacuum()
        assert FolderTable(spark, numbers.path).read().count() == 7

    def test_append_rejects_schema_mismatch(self, spark, numbers):
        with pytest.raises(TypeError):
            numbers.append(spark.range(1).select(F.lit(at("10:00")).alias("id")))

    def test_read_raises_for_missing_table(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            EventTable(spark, f"{tmp_path}/absent").read()


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert materialize(outer_df).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
