"""Test physical plan properties that matter at scale but don't show in results on small data."""

import re

import pytest
from pyspark.sql import functions as F

from footfall import order_metrics, order_sessions, session_table, sessionize
from footfall.functions.time import from_epoch_micros
from footfall.operators.cleaning import classify_lines, clean_events
from footfall.operators.devices import sessions_by_policy
from footfall.operators.joins import lookup
from footfall.operators.order_metrics import visits_before_order
from footfall.operators.sessions import sessionize_distinct, sessions_by_timeout
from footfall.operators.timeline import distinct_gaps, event_gaps
from footfall.operators.timeouts import gap_histogram
from footfall.plans.inputs import read_history, build_stored_history
from footfall.runtime import ensure_parallelism
from footfall.sources.dataset import read_log_lines
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def large(spark):
    """Return a SparkSession that simulates large data: no auto-broadcast and a low skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_session_table_prunes_columns_and_pushes_down_filters(large, shop_data):
    plan = get_physical_plan(session_table(read_history(large, shop_data)))
    assert (
        "ReadSchema: struct<timestamp:timestamp_ntz,customer_id:bigint,ip:string>"
        in plan
    )
    assert "IsNotNull(customer_id)" in plan.partition("PushedFilters")[2]


def test_per_customer_metrics_and_multiple_timeouts_add_no_shuffle(large, shop_data):
    events = read_history(large, shop_data)
    for df in (
        session_table(events),
        sessions_by_timeout(events, range(5, 11)),
        visits_before_order(order_sessions(events)),
    ):
        plan = get_physical_plan(df)
        assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_both_medians_use_single_scan(large, shop_data):
    metrics = order_metrics(order_sessions(read_history(large, shop_data)))
    metrics.collect()
    plan = get_physical_plan(metrics)
    assert plan.count("FileScan") == 1
    assert not re.search("Python|percentile|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    ("operator", "scans"),
    [(gap_histogram, 1), (event_gaps, 1), (sessions_by_policy, 2)],
)
def test_gap_and_device_policy_scan_counts(
    large, shop_data, monkeypatch, operator, scans
):
    monkeypatch.setattr("footfall.operators.timeline.EVENTS_PER_SLICE", 100)
    df = operator(read_history(large, shop_data))
    df.collect()
    assert get_physical_plan(df).count("FileScan") == scans


def test_stored_history_shuffles_string_columns_once(large, shop_data):
    df = build_stored_history(large, shop_data)
    plan = large._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput.*(?:user_agent|buf)#", plan)) == 1


def test_log_lines_are_parsed_once(large, shop_data):
    events = clean_events(classify_lines(read_log_lines(large, shop_data)))
    assert get_physical_plan(events).count("from_json") == 1


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(100, numPartitions=splits) for splits in (1, cores)
    )
    assert 2 * ensure_parallelism(single_partition_df).rdd.getNumPartitions() >= cores
    assert "Exchange" not in get_physical_plan(ensure_parallelism(parallel_df))


def test_skewed_time_buckets_need_no_extra_scan(large, shop_data, monkeypatch):
    monkeypatch.setattr("footfall.operators.sessions.CROWDED_CELL", 10)
    events = sessionize(read_history(large, shop_data))
    events.collect()
    plan = get_physical_plan(events)
    assert (plan.count("BroadcastHashJoin"), plan.count("FileScan")) == (1, 2)


@pytest.mark.parametrize(
    ("id_step", "time_step"),
    [(1, 10**6), (1, 1), (1, 0), (0, 0)],
    ids=["one long session", "a flood", "a stopped clock", "copies of one row"],
)
def test_single_customer_events_are_distributed_across_tasks(
    large, monkeypatch, id_step, time_step
):
    for threshold_name in ("sessions.CROWDED_CELL", "timeline.EVENTS_PER_SLICE"):
        monkeypatch.setattr(f"footfall.operators.{threshold_name}", 1000)
    large.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    events = large.range(0, 100_000, 1, 32).select(
        (F.col("id") * id_step).alias("id"),
        F.least("id", F.lit(0)).alias("customer_id"),
        from_epoch_micros(F.col("id") * time_step).alias("timestamp"),
    )
    for df in (sessionize(events), sessionize_distinct(events), distinct_gaps(events)):
        partition_counts = df.groupBy(F.spark_partition_id()).agg(
            F.count(df.columns[-1])
        )
        assert max(n for _, n in collect_sorted_rows(partition_counts)) < 20_000


def test_skew_join_applies_between_aggregations_on_join_key(large):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = large.range(0, 90_000, 1, 8).select(F.xxhash64(key).alias("key"), "id")
    min_ids = df.groupBy("key").agg(F.min("id").alias("first"))
    id_spans = (
        lookup(df, min_ids, ["key"])
        .groupBy("key")
        .agg(F.max(F.col("id") - F.col("first")))
    )
    id_spans.collect()
    assert "skew=true" in get_physical_plan(id_spans)
