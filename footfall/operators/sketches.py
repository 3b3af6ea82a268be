"""Approximate aggregations using mergeable, fixed-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import has_device
from footfall.functions.time import as_minutes, as_seconds, date_of, week_of
from footfall.operators.order_metrics import with_order_metric_values
from footfall.operators.timeline import event_gaps
from footfall.vocabulary import MEDIAN_MINUTES, MEDIAN_VISITS

# Percentiles have a relative rank error of about 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# 2 ** 15 registers give distinct counts a standard error of 0.6%.
HLL_BITS = 15

# Merge sketches in two stages so that no task reads a sketch from every input partition.
_MERGE_GROUPS = 256


def approximate_order_metrics(sessions: DataFrame) -> DataFrame:
    """Estimate the order metrics with quantile sketches and include the exact input counts."""
    median_us = F.percentile_approx("qualifying_us", 0.5, RANK_ACCURACY)
    return with_order_metric_values(sessions).agg(
        F.count("visits").alias("customers"),
        F.count("qualifying_us").alias("qualifying_sessions"),
        F.percentile_approx("visits", 0.5, RANK_ACCURACY)
        .cast("double")
        .alias(MEDIAN_VISITS),
        as_minutes(median_us).alias(MEDIAN_MINUTES),
    )


def weekly_gap_quantiles(
    events: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the gaps between a customer's events, by the week each gap ends."""
    fractions = [percent / 100 for percent in percents]
    weekly = (
        event_gaps(events, drop_first=True)
        .groupBy(week_of("timestamp").alias("week_start"))
        .agg(
            F.count("*").alias("gaps"),
            F.lit(list(percents)).alias("percent"),
            F.percentile_approx("gap_us", fractions, RANK_ACCURACY).alias("gap_us"),
        )
    )
    quantiles = weekly.select(
        "week_start", "gaps", F.inline(F.arrays_zip("percent", "gap_us"))
    )
    return quantiles.select(
        "week_start", "percent", "gaps", as_seconds("gap_us").alias("gap_seconds")
    )


def daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and HyperLogLog sketches of devices and customers per ``day``."""
    device_hash = F.when(has_device(), F.xxhash64("ip", "user_agent"))
    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(date_of("timestamp").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(device_hash, HLL_BITS).alias("devices"),
            F.hll_sketch_agg(customer_hash, HLL_BITS).alias("customers"),
        )
    )


def visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices and customers per day, week and month from daily sketches."""
    period_starts = {
        "day": F.col("day"),
        "week": week_of("day"),
        "month": F.trunc("day", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        )
    )


def heavy_hitters(
    events: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a field's non-null rows, in one pass.

    The estimation error is below ``min_share / 10`` of the field's ``total``. There are no false
    negatives, but values just below the threshold may also be returned.
    """
    # A frequent-items sketch that tracks k items has an error of at most 3.5 / k of the total.
    max_tracked = ceil(40 / min_share)
    top_k = ceil(2 / min_share)
    values = events.select(*(F.col(field).cast("string") for field in fields))
    return (
        values.unpivot([], list(fields), "field", "item")
        .where(F.col("item").isNotNull())
        .groupBy("field", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
        )
        .groupBy("field")
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .select(
            "field",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
            "total",
        )
        .withColumnRenamed("count", "estimate")
        .where(F.col("estimate") >= F.col("total") * (0.75 * min_share))
    )
