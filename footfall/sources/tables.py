"""Folder-based tables with atomic commits.

Spark writes each change to a new folder. The change is then committed by adding a versioned
manifest that lists the table's current folders. A job that fails before the commit leaves the table
unchanged, and a running query keeps reading its original snapshot. Nothing is overwritten. Only
``vacuum`` and ``drop`` delete data, and only superseded folders written by the current application.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.runtime import run_concurrently
from footfall.sources import files

# A table's monotonically increasing offset into its input, such as (micro-batch, delivery).
Position = tuple[int, ...]

# Compacted files are built from range partitions on the first column of about this size. This
# enables data skipping on scans without requiring a task to sort a whole file.
RANGE_BYTES = 2**20

_PARTITION_COLUMN = "part"
_UNPARTITIONED = "all"
_DATA_FILE_GLOB = "part-*"
_VERSION_FOLDER_GLOB = f"v{'[0-9]' * 6}*-{'[0-9a-f]' * 12}"
# Duplicates compress so well that a large partition can look small; salt it across this many tasks.
_MIN_WRITERS = 8
_FOLDERS_PER_SCAN = 32


class Table(Protocol):
    """The interface of a load target: a folder, catalog or database table."""

    def exists(self) -> bool: ...

    def create(self) -> None: ...

    def drop(self) -> None: ...

    def key_bits(self) -> int: ...

    def read(self) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...


class FolderTable:
    """A snapshot of the table at ``path`` when opened, plus changes made through this instance.

    If another writer commits in the meantime, the next change raises ``FileExistsError`` rather
    than build on stale state. ``partition_by`` is a non-null, low-cardinality date or integer
    expression; a change rewrites only the partitions that it deletes rows from. Passing only
    ``path`` opens an existing table read-only. ``properties`` holds metadata that is committed
    together with the rows and cleared on a full overwrite.

    Increase ``max_scans`` for tables with wide rows and frequent appends; see ``read``.
    Set ``spread_by`` for tables with large partitions; see ``build_partitioned_writer``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Column | None = None,
        max_scans: int = 1,
        spread_by: Column | None = None,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self._partition_by = partition_by
        self._max_scans = max_scans
        self._spread_by = spread_by
        self._read_only = schema is None

        manifest_path = files.last_glob_path(spark, f"{self.path}/_manifests", "*.json")
        manifest = (
            json.loads(files.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self.position: Position = tuple(manifest.get("position", ()))
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self._folders: dict[str, list[str]] | None = manifest.get("folders")

        schema = schema or manifest.get("schema")
        if schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        return self._folders is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish({}, (), {})

    def drop(self) -> None:
        """Mark the table as dropped if it exists, then run ``vacuum``."""
        if self.exists():
            self._publish(None, (), {})
        self.vacuum()

    def has_reached(self, position: Position | None) -> bool:
        """Return whether the change at ``position`` is committed, making a replay a no-op."""
        return position is not None and position <= self.position

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the table's data folders, optionally limited to ``partitions``."""
        if self._folders is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        selected = self._folders if partitions is None else partitions
        return [
            f"{self.path}/{name}"
            for part in selected
            for name in self._folders.get(part, ())
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``partitions``.

        Many small files make Spark choose large splits, which reduces parallelism on large files.
        To avoid this, folders from different writes are read in separate scans, up to ``max_scans``.
        """
        if self._read_only and self._attached_folders("corrections"):
            raise PermissionError(
                f"{self.path} has corrections that only its owner can apply."
            )
        folders = self.folders(partitions)
        if len(folders) <= _FOLDERS_PER_SCAN:
            return self.scan(folders)
        write_indexes: dict[str, int] = {}
        scan_groups: dict[int, list[str]] = {}
        for folder in folders:
            write_index = write_indexes.setdefault(
                folder.rpartition("/")[0], len(write_indexes)
            )
            scan_groups.setdefault(write_index % self._max_scans, []).append(folder)
        return reduce(DataFrame.union, map(self.scan, scan_groups.values()))

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read the rows in the given data ``folders`` exactly as written."""
        return self.spark.read.schema(self.schema).parquet(*folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        if self._partition_by is None:
            return [] if df.isEmpty() else [_UNPARTITIONED]
        partitions_df = df.select(self._partition_by.cast("string")).distinct()
        return [partition for (partition,) in partitions_df.collect()]

    def folders_of(self, df: DataFrame, key: str) -> set[str]:
        """Return the folders with rows matching ``df`` on ``key``, scanning only its partitions."""
        folder_name = F.regexp_extract(
            "_metadata.file_path", f"/(v[^/]+(/{_PARTITION_COLUMN}=[^/]+)?)/[^/]+$", 1
        )
        stored_df = self.scan(self.folders(self.partitions_of(df))).select(
            key, folder_name.alias("_name")
        )
        names_df = stored_df.join(df, key, "left_semi").select("_name").distinct()
        return {f"{self.path}/{folder_name}" for (folder_name,) in names_df.collect()}

    def count_files(self) -> int:
        """Count the data files on disk, including superseded ones."""
        patterns = (
            f"{_VERSION_FOLDER_GLOB}/{_DATA_FILE_GLOB}",
            f"{_VERSION_FOLDER_GLOB}/{_PARTITION_COLUMN}=*/{_DATA_FILE_GLOB}",
        )
        return sum(
            len(files.sizes(self.spark, self.path, pattern)) for pattern in patterns
        )

    def unused_folders(self) -> list[str]:
        """Return the folders left by superseded or uncommitted writes."""
        referenced = {
            *(self.folders() if self.exists() else ()),
            *self._attached_folders(),
        }
        unreferenced = []
        for version_folder in files.glob_paths(
            self.spark, self.path, _VERSION_FOLDER_GLOB
        ):
            partition_folders = files.glob_paths(
                self.spark, version_folder, f"{_PARTITION_COLUMN}=*"
            )
            folders = (
                [version_folder]
                if referenced.isdisjoint(partition_folders)
                else partition_folders
            )
            unreferenced += [folder for folder in folders if folder not in referenced]
        return unreferenced

    def vacuum(self) -> list[str]:
        """Delete unused folders written by this application and return those from earlier runs.

        Queries created before the last commit can no longer be run afterwards.
        """
        if files.exists(self.spark, self._next_manifest()):
            raise FileExistsError(
                f"Another writer has changed {self.path}; open it again."
            )
        return [
            path
            for path in self.unused_folders()
            if not files.remove_owned_folder(self.spark, path)
        ]

    def compact(self, target_file_bytes: int) -> None:
        """Compact until each partition has at most one file below half of ``target_file_bytes``.

        Partitions are compacted concurrently and committed atomically. The rows are unchanged.
        """
        current_folders = self._folders or {}
        tasks = (
            partial(self._merged, names, target_file_bytes)
            for names in current_folders.values()
        )
        folders = dict(
            zip(current_folders, run_concurrently(self.spark, *tasks), strict=True)
        )
        if folders != current_folders:
            self._publish(folders, self.position, self.properties)

    def append(self, df: DataFrame, position: Position | None = None) -> None:
        self.replace(df, partitions=(), position=position)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        position: Position | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically remove ``partitions`` (all by default) and add the rows of ``df``."""
        if not self.has_reached(position):
            self._swap_in(self._write(df), partitions, position, properties)

    def _swap_in(
        self,
        new_folders: Mapping[str, str],
        partitions: Collection[str] | None,
        position: Position | None,
        properties: Mapping[str, Any] | None,
        superseded: Collection[str] = (),
    ) -> None:
        folders = {
            partition: [
                name for name in names if f"{self.path}/{name}" not in superseded
            ]
            for partition, names in (self._folders or {}).items()
            if partitions is not None and partition not in partitions
        }
        for partition, name in new_folders.items():
            folders.setdefault(partition, []).append(name)
        retained_properties = {} if partitions is None else self.properties
        self._publish(
            folders,
            position or self.position,
            {**retained_properties, **(properties or {})},
        )

    def put(self, partition: str, df: DataFrame) -> None:
        """Overwrite a named partition with ``df``, in a table without ``partition_by``."""
        new_folders = list(self._write(df).values())
        self._publish(
            {**(self._folders or {}), partition: new_folders},
            self.position,
            self.properties,
        )

    def update(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        key_columns: Sequence[str],
        position: Position | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Delete the rows matching ``deletes_df`` on ``key_columns`` and insert ``inserts_df``."""
        if self.has_reached(position):
            return
        partitions = self.partitions_of(deletes_df)
        retained_df = self.read(partitions).join(
            deletes_df.select(*key_columns), list(key_columns), "left_anti"
        )
        self.replace(
            retained_df.unionByName(inserts_df.select(retained_df.columns)),
            partitions,
            position,
            properties,
        )

    def _attached_folders(self, *kinds: str) -> list[str]:
        """Return the owner's auxiliary folders, versioned with the table (all kinds by default)."""
        attached = self.properties.get("attached", {})
        return [
            f"{self.path}/{name}"
            for kind in kinds or attached
            for name in attached.get(kind, ())
        ]

    def _merged(self, folder_names: list[str], target_file_bytes: int) -> list[str]:
        """Compact a partition's folders that contain small files and return its new folder list."""
        n_files = None
        while sizes := self._with_small_files(folder_names, target_file_bytes // 2):
            # Compacted rows compress better, so the output files may still be too small.
            estimated_files = sum(sizes.values()) // target_file_bytes
            n_files = max(
                (
                    estimated_files
                    if n_files is None
                    else min(estimated_files, n_files - 1)
                ),
                1,
            )
            n_ranges = n_files * (sum(sizes.values()) // (n_files * RANGE_BYTES) + 1)
            df = self.scan([f"{self.path}/{name}" for name in sizes])
            repartitioned_df = df.repartitionByRange(
                n_ranges, df.columns[0], F.hash(*df.columns)
            )
            unchanged = [name for name in folder_names if name not in sizes]
            folder_names = [
                *unchanged,
                self._write_folder(repartitioned_df.coalesce(n_files).write),
            ]
        return folder_names

    def _with_small_files(
        self, folder_names: Sequence[str], min_file_bytes: int
    ) -> dict[str, int]:
        """Map folders with small files to their total bytes. Empty if at most one file is small."""
        sizes = {
            n: files.sizes(self.spark, f"{self.path}/{n}", _DATA_FILE_GLOB)
            for n in folder_names
        }
        candidates = [
            name
            for name, file_sizes in sizes.items()
            for size in file_sizes
            if size < min_file_bytes
        ]
        return (
            {name: sum(sizes[name]) for name in candidates}
            if len(candidates) > 1
            else {}
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new, uncommitted folder and return each partition's relative path."""
        df = df.select(self.schema.names)
        if df.schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"Rows of {df.schema.simpleString()} don't fit {self.path}."
            )
        name = self._write_folder(
            build_partitioned_writer(df, self._partition_by, self._spread_by)
        )
        if self._partition_by is None:
            return {_UNPARTITIONED: name}
        folders = files.glob_paths(
            self.spark, f"{self.path}/{name}", f"{_PARTITION_COLUMN}=*"
        )
        partitions = [folder.rpartition("=")[2] for folder in folders]
        return {
            partition: f"{name}/{_PARTITION_COLUMN}={partition}"
            for partition in partitions
        }

    def _write_folder(self, writer: DataFrameWriter) -> str:
        folder = files.allocate_owned_folder(self.path, f"v{self.version + 1:06d}")
        writer.parquet(folder)
        return folder.rpartition("/")[2]

    def _next_manifest(self) -> str:
        return f"{self.path}/_manifests/{self.version + 1:012d}.json"

    def _publish(
        self,
        folders: dict[str, list[str]] | None,
        position: Position,
        properties: dict[str, Any],
    ) -> None:
        if self._read_only:
            raise PermissionError(
                f"To change {self.path}, give its schema and partitioning."
            )
        version = self.version + 1
        manifest = {
            "version": version,
            "schema": self.schema.toDDL(),
            "position": position,
            "properties": properties,
            "folders": folders,
        }
        files.write_text(self.spark, self._next_manifest(), json.dumps(manifest))
        self.version, self.position = version, position
        self.properties, self._folders = properties, folders


def build_partitioned_writer(
    df: DataFrame, partition_by: Column | None, spread_by: Column | None = None
) -> DataFrameWriter:
    """Return a writer that writes each value of ``partition_by`` to a ``part=VALUE`` folder.

    An input task's rows for a partition go to a single writer task unless salted by ``spread_by``.
    """
    if partition_by is None:
        return df.write
    input_partition = F.spark_partition_id()
    salt = F.pmod(
        input_partition if spread_by is None else F.hash(input_partition, spread_by),
        F.lit(_MIN_WRITERS),
    )
    # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
    salted_df = df.withColumns({_PARTITION_COLUMN: partition_by, "_salt": salt})
    return (
        salted_df.hint("rebalance", _PARTITION_COLUMN, "_salt")
        .drop("_salt")
        .write.partitionBy(_PARTITION_COLUMN)
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = FolderTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
