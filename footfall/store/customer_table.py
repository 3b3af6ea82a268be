"""State keyed by customer, bucketed so that a batch reads only the buckets it needs."""

from collections.abc import Callable, Mapping
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.sources.scratch import materialize, scratch_scope
from footfall.sources.tables import FolderTable, Position

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096
# State stored as a change log is compacted after this many appends.
APPENDS_PER_FOLD = 30


class CustomerTable(FolderTable):
    """A change log, hash-bucketed by ``customer_id``.

    A batch reads the buckets of its customers and appends its own rows. The log is compacted
    periodically, which also adjusts the number of buckets to its size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._partition_by = _customer_bucket(self.n_buckets)

    @property
    def n_buckets(self) -> int:
        return self.properties.get("buckets", 1)

    def of_customers(self, df: DataFrame) -> DataFrame:
        """Return the table's rows for the customers in ``df``."""
        customers = df.select("customer_id").distinct()
        buckets = None
        if self.n_buckets > 1:
            # Accurate size statistics let Spark broadcast a small customer set, avoiding a shuffle.
            customers = materialize(customers)
            buckets = self.partitions_of(customers)
        return lookup(self.read(buckets), customers, ["customer_id"], "left_semi")

    def add(
        self,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda log: log,
        position: Position | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``df``. On compaction, ``compact_fn`` reduces the log to fewer equivalent rows."""
        n_appends = self.properties.get("appends", APPENDS_PER_FOLD) + 1
        if n_appends <= APPENDS_PER_FOLD:
            self.replace(df, (), position, {**(properties or {}), "appends": n_appends})
        else:
            self.create()
            log = self.read().union(df.select(self.schema.names))
            self.fill(compact_fn(log), position, properties)

    @scratch_scope()
    def fill(
        self,
        df: DataFrame,
        position: Position | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table with ``df``, choosing the number of buckets from its row count."""
        if self.has_reached(position):
            return
        df = materialize(df.select(self.schema.names))
        n_buckets = min(max(ceil(df.count() / ROWS_PER_BUCKET), 1), MAX_BUCKETS)
        layout = {"buckets": n_buckets, "appends": 0}
        try:
            self._partition_by = _customer_bucket(n_buckets)
            self.replace(df, None, position, {**(properties or {}), **layout})
        finally:
            self._partition_by = _customer_bucket(self.n_buckets)


def _customer_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(n_buckets))
