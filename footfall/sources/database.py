"""JDBC access to the stored events in a SQL table with a primary key."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from footfall.functions.events import customer_id_hash
from footfall.operators.constraints import ConstraintError
from footfall.operators.joins import lookup
from footfall.schema import EVENTS_TABLE, STORED_EVENTS_SCHEMA, MAX_TEXT_LENGTHS
from footfall.sources import files
from footfall.sources.scratch import materialize

SETTING_PREFIX = "spark.footfall.jdbc"
# Signed primary key types by bit width: (SQL type name, java.sql.Types code).
KEY_TYPES = {16: ("SMALLINT", 5), 32: ("INTEGER", 4), 64: ("BIGINT", -5)}

_MAX_ATTEMPTS = 3
# Derby's maximum VARCHAR length. Casting to it never truncates a value within the column limits.
_WIDE_VARCHAR = "VARCHAR(32672)"
_TIME_AS_TEXT = 'CAST("timestamp" AS VARCHAR(30))'
# Derby formats timestamps in the JVM time zone, but returns their individual fields as stored.
_DERBY_TIME_AS_TEXT = f"""
    SUBSTR({_TIME_AS_TEXT}, 1, 11) || RTRIM(CHAR(HOUR("timestamp"))) || ':'
    || RTRIM(CHAR(MINUTE("timestamp"))) || SUBSTR({_TIME_AS_TEXT}, 17)
"""


def get_configured_table(
    spark: SparkSession, name: str = EVENTS_TABLE, local_folder: str | None = None
) -> "DatabaseTable":
    """A table in the database named by the settings ``spark.footfall.jdbc.{url,user,password}``.

    Without a URL, a session that runs in one process falls back on an embedded Derby database: in
    ``local_folder``, or in memory if that is not on a local disk. No other process can reach it.
    """
    settings = {
        key: value
        for key in ("url", "user", "password")
        if (value := spark.conf.get(f"{SETTING_PREFIX}.{key}", None))
    }
    if "url" in settings:
        return DatabaseTable(spark, settings.pop("url"), name, settings)
    if local_folder is None or spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SETTING_PREFIX}.url to a database that all executors can reach."
        )
    scheme, _, folder = files.qualify_path(spark, local_folder).partition(":")
    storage = "directory" if scheme == "file" else "memory"
    # Prevent Derby from leaving a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return DatabaseTable(
        spark, f"jdbc:derby:{storage}:{folder}/database;create=true", name
    )


@dataclass(frozen=True)
class DatabaseTable:
    """A PostgreSQL or Derby table. ``name`` must be an unquoted, unqualified identifier.

    Timestamps are transferred as strings, because JDBC would shift them by the JVM time zone.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str = EVENTS_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    _condition: str = field(default="1 = 1", repr=False)

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} is not a plain table name.")

    def exists(self) -> bool:
        with self._transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name.lower()
            )
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def create(self, key_bits: int = 64) -> None:
        """Create the table with its primary key and length limits if it does not exist."""
        if not self.exists():
            sql_types = {
                column.name: self._sql_type(column) for column in STORED_EVENTS_SCHEMA
            }
            sql_types["id"], _ = KEY_TYPES[key_bits]
            columns = ", ".join(
                f'"{name}" {sql_type}' for name, sql_type in sql_types.items()
            )
            self._execute(
                f'CREATE TABLE {self.name} ({columns}, PRIMARY KEY ("id"))',
                f'CREATE INDEX {self.name}_customers ON {self.name} ("customer_id")',
            )

    def key_bits(self) -> int:
        """Return the bit width of the existing table's primary key."""
        with self._transaction() as statement:
            result_set = statement.executeQuery(
                f'SELECT "id" FROM {self.name} WHERE 1 = 0'
            )
            type_code = result_set.getMetaData().getColumnType(1)
        return next(
            (bits for bits, (_, code) in KEY_TYPES.items() if code == type_code), 64
        )

    def drop(self) -> None:
        if self.exists():
            self._execute(f"DROP TABLE {self.name}")

    def read(self) -> DataFrame:
        """Read the table over parallel connections, partitioned by id range."""
        min_id, max_id = self._select_numbers('MIN("id")', 'MAX("id")')
        timestamp_sql = _DERBY_TIME_AS_TEXT if self._is_derby() else _TIME_AS_TEXT
        other_columns = ", ".join(
            f'"{name}"' for name in STORED_EVENTS_SCHEMA.names if name != "timestamp"
        )
        df = self.spark.read.jdbc(
            self.url,
            f'(SELECT {other_columns}, {timestamp_sql} AS "timestamp" FROM {self._rows()}) AS events',
            column="id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.connections,
            properties={**self.properties, "fetchsize": "10000"},
        )
        return df.select(
            [
                F.col(column.name).cast(column.dataType)
                for column in STORED_EVENTS_SCHEMA
            ]
        )

    def snapshot(self, *columns: Column | str) -> DataFrame:
        """Materialize a consistent snapshot of the given columns.

        Parallel JDBC connections do not share a transaction. Loads insert rows and shift session
        ids, so an unchanged count and sum show that no load committed during the read. A change
        that also deletes rows could leave both unchanged, so it must not run alongside another job.
        """
        checksum_exprs = ("COUNT(*)", 'SUM("session_id")')
        for _ in range(_MAX_ATTEMPTS):
            checksum_before = self._select_numbers(*checksum_exprs)
            snapshot_df = materialize(self.read().select(*columns))
            if self._select_numbers(*checksum_exprs) == checksum_before:
                return snapshot_df
        raise RuntimeError(f"{self.name} kept changing while it was read.")

    def totals(self) -> list[int]:
        """Return the event count, session count and session id sum, computed in the database."""
        sessions_subquery = f"""(
            SELECT CAST(COUNT(*) AS BIGINT) AS events, SUM("session_id") AS ids
            FROM {self._rows()} GROUP BY "customer_id", "session_id"
        ) AS sessions"""
        return self._select_numbers(
            "SUM(events)", "COUNT(*)", "SUM(ids)", source=sessions_subquery
        )

    @contextmanager
    def of_customers(self, customers_df: DataFrame) -> Iterator["DatabaseTable"]:
        """Yield a view of the table, filtered in the database to the given distinct customers."""
        with self._staged(customers_df, key="customer_id") as (staging_table, _):
            yield replace(self, _condition=_customer_filter_sql(staging_table))

    def append(self, df: DataFrame) -> None:
        """Append rows atomically. Raise ``ConstraintError`` if any belong to an erased customer."""
        _, n_erased = self.screen(df)
        if n_erased:
            raise ConstraintError({"erased": n_erased})
        self.change(df)

    def change(
        self,
        inserts_df: DataFrame,
        updates_df: DataFrame | None = None,
        expected_count: int | None = None,
        deletes_df: DataFrame | None = None,
    ) -> tuple[int, int]:
        """Apply inserts and ``session_id`` updates in one transaction and return both counts.

        The ids in ``deletes_df`` are deleted first, so an inserted row can reuse one. If the table
        no longer has ``expected_count`` rows, the change is stale and is rejected.
        """
        inserts_df = inserts_df.withColumn(
            "timestamp", F.col("timestamp").cast("string")
        )
        columns = ", ".join(map(self._from_staging, STORED_EVENTS_SCHEMA.names))
        with ExitStack() as stack:
            staging_table, n_inserted = stack.enter_context(
                self._staged(inserts_df.select(STORED_EVENTS_SCHEMA.names))
            )
            queries, n_updated = [
                f"INSERT INTO {self.name} SELECT {columns} FROM {staging_table}"
            ], 0
            if updates_df is not None:
                staged_updates = self._staged(
                    updates_df.select("id", "session_id"), key="id"
                )
                ids_table, n_updated = stack.enter_context(staged_updates)
                queries.append(f"""UPDATE {self.name} SET "session_id" =
                    (SELECT "session_id" FROM {ids_table} WHERE {ids_table}."id" = {self.name}."id")
                    WHERE "id" IN (SELECT "id" FROM {ids_table})""")
            if deletes_df is not None:
                ids_table, _ = stack.enter_context(
                    self._staged(deletes_df.select("id"), key="id")
                )
                queries.insert(
                    0,
                    f'DELETE FROM {self.name} WHERE "id" IN (SELECT "id" FROM {ids_table})',
                )
            with self._transaction() as statement:
                if expected_count is not None:
                    statement.execute(f"LOCK TABLE {self.name} IN EXCLUSIVE MODE")
                    if _query_int_aggregates(statement, ["COUNT(*)"], self._rows()) != [
                        expected_count
                    ]:
                        raise RuntimeError(
                            f"Another load has changed {self.name}; load again."
                        )
                for sql in queries:
                    statement.execute(sql)
        return n_inserted, n_updated

    def erase(self, customers_df: DataFrame) -> int:
        """Delete the rows of the given distinct customers and return the number of rows deleted.

        The same transaction records each ``customer_id`` hash in the tombstone table
        ``NAME_erased``, which ``drop`` does not remove.
        """
        tombstones = self._erasures()
        if not tombstones.exists():
            self._execute(
                f'CREATE TABLE {tombstones.name} ("digest" VARCHAR(64) PRIMARY KEY)'
            )
        staged_customers = self._staged(
            customers_df.select("customer_id", customer_id_hash()), key="customer_id"
        )
        with staged_customers as (staging_table, _), self._transaction() as statement:
            statement.execute(
                f"""INSERT INTO {tombstones.name} SELECT CAST("digest" AS VARCHAR(64)) FROM {staging_table}
                EXCEPT SELECT "digest" FROM {tombstones.name}"""
            )
            return statement.executeLargeUpdate(
                f"DELETE FROM {self.name} WHERE {_customer_filter_sql(staging_table)}"
            )

    def screen(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Filter out erased customers. Return the remaining rows and the number of rows removed."""
        tombstones = self._erasures()
        if not tombstones.exists():
            return df, 0
        predicates = [f""" "digest" LIKE '{digit:x}%' """ for digit in range(16)]
        digests_df = self.spark.read.jdbc(
            self.url,
            tombstones.name,
            predicates=predicates,
            properties=dict(self.properties),
        )
        hashed_df = df.select("*", customer_id_hash())
        digests_df = materialize(digests_df)
        retained_df = lookup(hashed_df, digests_df, ["digest"], "left_anti").drop(
            "digest"
        )
        return (
            retained_df,
            lookup(hashed_df, digests_df, ["digest"], "left_semi").count(),
        )

    def _erasures(self) -> "DatabaseTable":
        return DatabaseTable(
            self.spark, self.url, f"{self.name}_erased", self.properties
        )

    @contextmanager
    def _staged(
        self, df: DataFrame, key: str | None = None
    ) -> Iterator[tuple[str, int]]:
        """Stage ``df`` in a temporary table, indexed on ``key``, and yield its name and row count.

        Spark commits each task separately, so tasks never write to the target table. A task retried
        after its commit stages duplicates; the row count check detects this and staging is retried.
        """
        expected_count = df.count()
        name = f"{self.name}_{uuid4().hex[:12]}"
        staging_table = DatabaseTable(self.spark, self.url, name, self.properties)
        options = {
            **self.properties,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
        }
        if key:
            options["createTableColumnTypes"] = (
                f"{key} {self._sql_type(STORED_EVENTS_SCHEMA[key])}"
            )
        for _ in range(_MAX_ATTEMPTS):
            try:
                df.write.jdbc(self.url, name, properties=options)
                if staging_table._select_numbers("COUNT(*)") == [expected_count]:
                    if key:
                        self._execute(
                            f'CREATE UNIQUE INDEX {name}_key ON {name} ("{key}")'
                        )
                    yield name, expected_count
                    return
            finally:
                staging_table.drop()
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows for {self.name}."
        )

    def _rows(self) -> str:
        return f"{self.name} WHERE {self._condition}"

    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _sql_type(self, column: StructField) -> str:
        if column.name in MAX_TEXT_LENGTHS:
            # Derby measures length in UTF-16 code units, and one character can take two.
            return f"VARCHAR({MAX_TEXT_LENGTHS[column.name] * (2 if self._is_derby() else 1)})"
        if column.dataType == StringType():
            return "CLOB" if self._is_derby() else "TEXT"
        return "TIMESTAMP" if column.dataType == TimestampNTZType() else "BIGINT"

    def _from_staging(self, name: str) -> str:
        """Return SQL that casts a staging column to its target type. Staged text is unbounded."""
        varchar = f'CAST("{name}" AS {_WIDE_VARCHAR})'
        if name == "timestamp":
            return (
                f"TIMESTAMP({varchar})"
                if self._is_derby()
                else f"CAST({varchar} AS TIMESTAMP)"
            )
        return varchar if name in MAX_TEXT_LENGTHS else f'"{name}"'

    def _execute(self, *queries: str) -> None:
        with self._transaction() as statement:
            for sql in queries:
                statement.execute(sql)

    def _select_numbers(self, *aggregates: str, source: str | None = None) -> list[int]:
        with self._transaction() as statement:
            return _query_int_aggregates(statement, aggregates, source or self._rows())

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _customer_filter_sql(customers_table: str) -> str:
    return f'"customer_id" IN (SELECT "customer_id" FROM {customers_table})'


def _query_int_aggregates(
    statement: Any, aggregates: Sequence[str], source: str
) -> list[int]:
    """Query integer aggregates over ``source``. Nulls are returned as 0."""
    with closing(
        statement.executeQuery(f"SELECT {', '.join(aggregates)} FROM {source}")
    ) as result:
        result.next()
        return [result.getLong(index) for index in range(1, len(aggregates) + 1)]
