"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20


def broadcast_if_small(table: DataFrame, n_rows: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if row count times maximum row size fits ``MAX_BROADCAST_BYTES``."""
    return F.broadcast(table) if n_rows * row_bytes <= MAX_BROADCAST_BYTES else table


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    The join is null-safe. This also keeps it from sharing shuffles with an upstream or downstream
    aggregation, which would prevent adaptive query execution from splitting skewed partitions.
    Spark broadcasts ``table`` instead when its size is under the broadcast threshold.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def with_share(
    rows: DataFrame, value_col: str, group_cols: Sequence[str], share_col: str
) -> DataFrame:
    """Add ``value_col`` as a share of its group total, without moving a whole group to one task."""
    totals = rows.groupBy(*group_cols).agg(F.sum(value_col).alias(share_col))
    return lookup(rows, totals, group_cols).withColumn(
        share_col, F.col(value_col) / F.col(share_col)
    )
