"""Convert whole-file gzip WARC archives to a seekable format and read them in parallel.

An archive compressed as a single gzip stream is not splittable. ``normalise`` decompresses it once
and writes each record as a separate gzip member, with a sidecar offset index that gives every task
random access to the records.

Tasks open files through Arrow, so folders must be on a shared file system that Arrow supports.
Files are written to a hidden temporary path and renamed when complete, so task retries are safe.
"""

import gzip
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from hashlib import sha1
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.tasks import SLICE_BYTES, Batches, runs
from footfall.runtime import shuffle_partitions
from footfall.sources import files
from footfall.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = """
    archive string, offset bigint, length bigint, record_type string, record_id string, url string
"""

_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_RESULT_FIELDS = {
    "path": pa.string(),
    "archive": pa.string(),
    "n_records": pa.int64(),
    "error": pa.string(),
}
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


class ArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def write_monolithic(records: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write each partition's binary ``record``s as one gzip stream; return each file's ``path``.

    ``folder`` must be new or empty. Empty partitions and empty inputs produce no files.
    """
    folder = _require_empty_folder(records.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        with _open_atomic_output(path) as archive:
            for batch in chain([first_batch], batches):
                for record in batch["record"]:
                    archive.write(compressor.compress(record.as_buffer()))
            archive.write(compressor.flush())
        yield pa.record_batch({"path": [path]})

    return materialize(
        records.select("record").mapInArrow(write_partition, "path string")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every archive under ``folder``."""
    options = {"pathGlobFilter": f"*{ARCHIVE_SUFFIX}", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def normalise(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder`` with one gzip member per record.

    ``folder`` must be new or empty. Record order and bytes are preserved, and records of any size
    are streamed in chunks. Each archive gets a sidecar index with one JSON line per record,
    following ``INDEX_SCHEMA``. Multi-member input is also supported.

    Returns each distinct non-null ``path`` with its output ``archive`` name and ``n_records``.
    A corrupt file produces no output and is reported in ``error``. A file that can't be opened
    raises an exception.
    """
    spark = archives.sparkSession
    folder = _require_empty_folder(spark, folder)

    def normalise_partition(batches: Batches) -> Batches:
        for batch in batches:
            results = [
                _normalise_file(path, folder, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, pa.schema(_RESULT_FIELDS))

    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(shuffle_partitions(spark))
    )
    schema = "path string, archive string, n_records bigint, error string"
    return materialize(paths.mapInArrow(normalise_partition, schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all indexes that ``normalise`` wrote to ``folder`` as ``INDEX_SCHEMA`` rows."""
    return spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the WARC ``header`` and ``payload`` for each row of a full or filtered index.

    The payload is the record's content block, with the HTTP header stripped from HTTP messages.
    Reads are coalesced for records that are adjacent in both the index and the archive.
    """
    folder = files.qualify_path(index.sparkSession, folder)

    def decompress_records(batches: Batches) -> Iterator[bytes]:
        for batch in batches:
            names = batch["archive"].to_numpy(zero_copy_only=False)
            offsets = batch["offset"].to_numpy()
            lengths = batch["length"].to_numpy()
            for run in runs(names):
                file_system, path = _resolve_path(f"{folder}/{names[run.start]}")
                with file_system.open_input_file(path) as archive:
                    for member in _read_members(archive, offsets[run], lengths[run]):
                        yield zlib.decompress(member, _GZIP_FORMAT)

    def read_partition(batches: Batches) -> Batches:
        for records in _batch_records(decompress_records(batches)):
            headers, payloads = zip(*map(_split_record, records), strict=True)
            yield pa.record_batch(
                {"header": headers, "payload": pa.array(payloads, pa.binary())}
            )

    locations = index.select("archive", "offset", "length")
    return locations.mapInArrow(read_partition, "header string, payload binary")


def _read_members(
    archive: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Yield each byte range, coalescing adjacent reads up to about ``SLICE_BYTES``."""
    has_gap = offsets != np.roll(offsets + lengths, 1)
    for span in runs(
        np.cumsum(has_gap) + (np.cumsum(lengths) - lengths) // SLICE_BYTES
    ):
        data = archive.read_at(int(lengths[span].sum()), int(offsets[span.start]))
        for end, length in zip(
            np.cumsum(lengths[span]).tolist(), lengths[span].tolist()
        ):
            yield data[end - length : end]


def _normalise_file(path: str, folder: str, level: int) -> dict[str, str | int]:
    # Append a path hash because archives in different folders may share a file name.
    stem = path.rpartition("/")[2].removesuffix(ARCHIVE_SUFFIX).lstrip("._")
    name = f"{stem}-{sha1(path.encode()).hexdigest()[:16]}{ARCHIVE_SUFFIX}"
    file_system, location = _resolve_path(path)
    n_records = 0
    try:
        with (
            file_system.open_input_stream(location, compression=None) as source,
            gzip.open(source) as stream,
            _open_atomic_output(f"{folder}/{name}{INDEX_SUFFIX}") as index,
            _open_atomic_output(f"{folder}/{name}") as archive,
        ):
            for header in iter(partial(_read_header, stream), b""):
                fields, offset = _parse_header_fields(header), archive.tell()
                compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
                for chunk in chain([header], _read_block(stream, fields)):
                    archive.write(compressor.compress(chunk))
                archive.write(compressor.flush())

                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                }
                entry |= {
                    column: fields.get(field)
                    for column, field in _INDEXED_FIELDS.items()
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records += 1
    except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        return {"path": path, "error": f"After {n_records} records: {error}"}
    return {"path": path, "archive": name, "n_records": n_records}


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header and its trailing blank line. Return empty bytes at EOF."""
    header = bytearray(stream.readline(_MAX_HEADER_BYTES))
    if header and not header.startswith(b"WARC/"):
        raise ArchiveError("A record does not begin with a WARC version.")
    while header and not header.endswith(_BLANK_LINE):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise ArchiveError("A header does not end.")
        header += line
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    if not fields.get("content-length", "").isdecimal():
        raise ArchiveError("A record has no Content-Length.")
    remaining = int(fields["content-length"])
    while remaining and (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
        remaining -= len(chunk)
        yield chunk
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise ArchiveError("A record does not end where its Content-Length says.")
    yield _BLANK_LINE


def _split_record(record: bytes) -> tuple[str, bytes]:
    header, _, block = record.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    if (
        _parse_header_fields(header)
        .get("content-type", "")
        .startswith("application/http")
    ):
        block = block.partition(_BLANK_LINE)[2]
    return header.decode(errors="replace"), block


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _require_empty_folder(spark: SparkSession, folder: str) -> str:
    if files.glob_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty.")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Spark path for Arrow, mapping Hadoop's s3a and s3n schemes to s3."""
    uri = re.sub("^s3[an]:", "s3:", f"file:{path}" if path.startswith("/") else path)
    return FileSystem.from_uri(quote(uri, safe=":/@"))


@contextmanager
def _open_atomic_output(path: str) -> Iterator[pa.NativeFile]:
    file_system, location = _resolve_path(path)
    temp_path = f"{location.rpartition('/')[0]}/.draft-{uuid4().hex}"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, location)
