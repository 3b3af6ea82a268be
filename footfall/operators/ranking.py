"""Top-N selection and row numbering that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.runtime import shuffle_partitions
from footfall.sources.scratch import materialize

# Spark numbers output files with five digits; beyond that, file names no longer sort in task order.
_MAX_RANGES = 100_000


def first_row_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the row with the minimum ``order_by`` per key, using map-side partial aggregation."""
    value_cols = [column for column in df.columns if column != key]
    first_rows = df.groupBy(key).agg(
        F.min_by(F.struct(*value_cols), order_by).alias("_first")
    )
    return first_rows.select(key, "_first.*").select(df.columns)


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def number_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by ``order_by`` and add 1-based row numbers: ``row_no`` globally, and ``key_row_no``
    within each value of the first sort column. The output partitions follow the sort order.

    Rows are range-partitioned about evenly, splitting hot keys if needed, with the input partition
    id as a tiebreaker. Each range is numbered independently, then offset by the row count of the
    preceding ranges.
    """
    key = order_by[0]
    n_ranges = min(shuffle_partitions(df.sparkSession), _MAX_RANGES)
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(n_ranges, *order_by, "_origin")
        .select(*df.columns, F.spark_partition_id().alias("_range"))
    )

    # One row per range, so small enough for a global window and a broadcast. Only the last key of
    # a range can continue into the next.
    range_stats = (
        partitioned.groupBy("_range", key)
        .agg(F.count("*").alias("rows"))
        .groupBy("_range")
        .agg(F.sum("rows").alias("rows"), F.max(F.struct(key, "rows")).alias("tail"))
    )
    global_window = Window.orderBy("_range")
    tail_rows = F.sum("tail.rows").over(
        Window.partitionBy(f"tail.{key}").orderBy("_range")
    )
    offsets = range_stats.withColumn("tail_rows", tail_rows).select(
        "_range",
        (F.sum("rows").over(global_window) - F.col("rows")).alias("_rows_before"),
        F.lag(f"tail.{key}").over(global_window).alias("_open_key"),
        F.lag("tail_rows", default=0).over(global_window).alias("_open_rows"),
    )

    range_window = Window.partitionBy("_range").orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_key = F.when(F.col("_place") == 1, F.col("_open_key")).otherwise(
        F.col("_previous")
    )
    key_boundary = F.when(~F.col(key).eqNullSafe(previous_key), F.col("_place"))
    key_start = F.coalesce(
        F.max(key_boundary).over(running_window), 1 - F.col("_open_rows")
    )
    return (
        lookup(partitioned, F.broadcast(offsets), ["_range"])
        .repartitionById(n_ranges, "_range")
        .withColumns(
            {
                "_place": F.count("*").over(running_window),
                "_previous": F.lag(key).over(range_window),
            }
        )
        .select(
            (F.col("_rows_before") + F.col("_place")).alias("row_no"),
            (F.col("_place") - key_start + 1).alias("key_row_no"),
            *df.columns,
        )
    )
