"""Read and write folders of raw logs in JSON Lines format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from footfall.sources import files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class LogFolder:
    """Raw logs exposed as ``(file_name, line)`` rows.

    ``path`` is a file, a folder or a glob, and each file is one log, identified by its path. A
    folder may instead be partitioned by log, as ``file_name=NAME/``. ``append`` uses this layout
    so that multiple tasks can write a log of any size in parallel.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self._lines(self.spark.read)

    def stream(self, max_files_per_trigger: int = 10_000) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        return self._lines(reader)

    def file_names(self) -> DataFrame:
        """Return the distinct log names without reading file contents."""
        listing_df = self._load(
            self.spark.read.format("binaryFile"), _BINARY_FILE_SCHEMA
        )
        return listing_df.select("file_name").distinct()

    def append(self, lines_df: DataFrame) -> None:
        writer = lines_df.select("file_name", "line").write.partitionBy("file_name")
        writer.mode("append").text(self.path)

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # A carriage return is whitespace in JSON, not a record delimiter.
        text_df = self._load(
            reader.format("text").option("lineSep", "\n"), "value string"
        )
        return text_df.select("file_name", F.col("value").alias("line"))

    def _load(
        self, reader: DataFrameReader | DataStreamReader, schema_ddl: str
    ) -> DataFrame:
        if files.last_glob_path(self.spark, self.path, "file_name=*"):
            partitioned_df = reader.schema(f"{schema_ddl}, file_name string").load(
                self.path
            )
            return partitioned_df.fillna("", "file_name")
        logs_df = reader.schema(schema_ddl).load(self.path)
        return logs_df.withColumn("file_name", F.col("_metadata.file_path"))
