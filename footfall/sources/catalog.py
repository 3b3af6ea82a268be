"""Event storage in a managed Spark catalog table that can be queried by name."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.schema import EVENTS_TABLE, STORED_EVENTS_SCHEMA
from footfall.sources.scratch import create_temporary_folder


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a database in a temporary folder, yield its name and drop it on exit."""
    name = f"footfall_{uuid4().hex}"
    location = create_temporary_folder(spark).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


@dataclass(frozen=True)
class CatalogTable:
    """A managed events table. Appends use Spark's file committer, so a failed job adds no rows."""

    spark: SparkSession
    name: str = EVENTS_TABLE

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create the table if it does not exist; raise ``TypeError`` on a schema mismatch."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({STORED_EVENTS_SCHEMA.toDDL()}) USING parquet",
            [self.name],
        )
        if self.read().schema.simpleString() != STORED_EVENTS_SCHEMA.simpleString():
            raise TypeError(
                f"{self.name} exists, but not with the stored events' columns."
            )

    def drop(self) -> None:
        """Drop the table and its data, if it exists."""
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [self.name])

    def key_bits(self) -> int:
        return 64

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        df.select(STORED_EVENTS_SCHEMA.names).write.insertInto(self.name)
