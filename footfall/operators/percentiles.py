"""Exact percentiles and ranks of integer columns, for groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory, which does not
scale to microsecond durations. Here values are counted first, then bucketed by their high-order
bits. Cumulative bucket counts locate the bucket containing a rank, and values are sorted only
within a bucket. For microseconds a bucket is about a second wide.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.operators.joins import lookup

_BUCKET_BITS = 20


class Percentile(NamedTuple):
    """The value at position ``fraction * (n - 1)`` of the sorted column, interpolated linearly."""

    column: str
    fraction: float


def median(column: str) -> Percentile:
    return Percentile(column, 0.5)


def summarize(
    df: DataFrame,
    by: Sequence[str],
    percentiles: Mapping[str, Percentile],
    totals: Mapping[str, Column] | None = None,
    groups: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with exact ``percentiles`` and ``totals``, computed in one pass.

    Percentiles ignore nulls and are null for a group with no values. Each total sums a numeric
    expression and defaults to 0. ``groups`` lists values of ``by`` to include even without data.
    ``weight`` names a frequency column for the percentiles; a negative weight cancels out other
    rows with the same value.
    """
    totals = totals or {}
    columns = list(
        dict.fromkeys(percentile.column for percentile in percentiles.values())
    )
    df = df.select(
        *by,
        F.array(*(F.col(column).cast("bigint") for column in columns)).alias("_values"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
        *(expr.alias(name) for name, expr in totals.items()),
    )
    values = F.posexplode("_values").alias("_series", "_value")
    unpivoted = df.select(*by, *totals, "_weight", values)
    if groups is not None:
        unpivoted = unpivoted.unionByName(groups, allowMissingColumns=True)
    counts = unpivoted.groupBy(*by, "_series", "_value").agg(
        F.sum(F.nvl2("_value", "_weight", F.lit(0))).alias("_n"),
        *(
            F.sum(F.when(F.col("_series") == 0, F.col(name))).alias(name)
            for name in totals
        ),
    )

    positions = {
        name: F.when(
            F.col("_series") == columns.index(column), (F.col("_size") - 1) * fraction
        )
        for name, (column, fraction) in percentiles.items()
    }
    runs = _build_sorted_runs(counts, by, ["_n", *totals], list(positions.values()))
    return runs.groupBy(*by).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in totals),
        *(_value_at(position).alias(name) for name, position in positions.items()),
    )


def _build_sorted_runs(
    counts: DataFrame,
    by: Sequence[str],
    sum_cols: Sequence[str],
    positions: Sequence[Column],
) -> DataFrame:
    """Split each sorted series of ``_size`` values into runs of length ``_n`` at offset ``_before``.

    A run is a whole bucket, except that buckets containing the floor or ceiling of one of
    ``positions`` are expanded into one run per value.
    """
    series_cols = [*by, "_series"]
    counts = counts.withColumn("_bucket", F.shiftright("_value", _BUCKET_BITS))
    bucket_key = F.struct(*series_cols, "_bucket")
    series_window = Window.partitionBy(*series_cols)
    buckets = (
        counts.groupBy(*series_cols, "_bucket")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns(
            {
                "_key": bucket_key,
                "_size": F.sum("_n").over(series_window),
                "_before": _count_before(series_window, "_bucket"),
            }
        )
    )
    should_expand = reduce(
        or_,
        (
            _contains_rank(F.floor(pos)) | _contains_rank(F.ceil(pos))
            for pos in positions
        ),
    )
    values = counts.select(
        bucket_key.alias("_value_key"), "_value", F.struct(*sum_cols).alias("_own")
    )
    return (
        buckets.join(
            values, should_expand & (F.col("_key") == F.col("_value_key")), "left"
        )
        .withColumn("_own", F.coalesce("_own", F.struct(*sum_cols)))
        .select(*series_cols, "_key", "_size", "_before", "_value", "_own.*")
        .withColumn(
            "_before",
            F.col("_before") + _count_before(Window.partitionBy("_key"), "_value"),
        )
    )


def _count_before(window: WindowSpec, order_col: str) -> Column:
    running_window = window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum("_n").over(running_window) - F.col("_n")


def _contains_rank(rank: Column) -> Column:
    return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_n"))


def _value_at(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_value"))).cast(
        "double"
    )
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_value"))).cast(
        "double"
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def with_mean_rank(df: DataFrame, column: str, weight: str) -> DataFrame:
    """Add ``rank``, the 1-based global rank of ``column``. Ties get their average rank.

    Each row counts as ``weight`` occurrences of its value, which must not be null.
    """
    counts = (
        df.groupBy(column)
        .agg(F.sum(weight).alias("_n"))
        .withColumn("_bucket", F.shiftright(column, _BUCKET_BITS))
    )
    # The only unpartitioned window is over buckets, whose count depends only on the value range.
    buckets = (
        counts.groupBy("_bucket")
        .agg(F.sum("_n").alias("_n"))
        .select(
            "_bucket", _count_before(Window.partitionBy(), "_bucket").alias("_before")
        )
    )
    offset = F.col("_before") + _count_before(Window.partitionBy("_bucket"), column)
    ranks = counts.join(buckets, "_bucket").select(
        column, (offset + (F.col("_n") + 1) / 2).alias("rank")
    )
    return lookup(df, ranks, [column])
