"""Parallel reader for WARC archives.

Spark's text source can only split an archive on a delimiter, which may also occur in a body, and it
hides corruption. The binary source would load a whole archive into one row. Instead, Spark
distributes the archive paths, and each task streams its files with a Content-Length-based parser.
"""

import gzip
import io
import math
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.pandas.types import from_arrow_schema

from storescan.sources.files import HadoopDirectory

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ARCHIVES_PER_TASK = 4
# Task startup costs more than reading a small archive, so pack those into tasks of up to this size.
BYTES_PER_TASK = 32 << 20

# Listing is parallelized at the crawl segment level: crawl-data/<crawl>/segments/<segment>.
_PARALLEL_LISTING_DEPTH = 4
_RECORD_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("record_no", pa.int64()),
        ("rec_type", pa.string()),
        ("target_uri", pa.string()),
        ("warc_date", pa.string()),
        ("body", pa.string()),
        ("problem", pa.string()),
    ]
)
_HEADER_COLUMNS = {
    b"warc-type": "rec_type",
    b"warc-target-uri": "target_uri",
    b"warc-date": "warc_date",
    b"content-length": "length",
}
_LISTING_SCHEMA = pa.schema([("file_path", pa.string()), ("is_folder", pa.bool_())])
_SIZE_SCHEMA = pa.schema([("size", pa.int64())])
_ASCII_ESCAPE_PATTERN = re.compile(rb"\\u00[2-7]")
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1 << 20
_MAX_BATCH_CHARS = 8 << 20
_MAX_BATCH_ROWS = 10_000


class CorruptArchiveError(ValueError):
    """Raised when an archive is not a sequence of complete WARC records."""


_CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)


class ArchiveStats(NamedTuple):
    """The number of archives to read and their mean size in bytes (None if none were found)."""

    archives: int
    mean_bytes: float | None

    def portions(self, archives_per_batch: int, bytes_per_batch: int) -> int:
        """Return the number of batches, coalescing small ones up to `bytes_per_batch`."""
        max_batches = math.ceil(self.archives / archives_per_batch)
        if self.mean_bytes is None:
            return max_batches
        return min(
            max_batches,
            math.ceil(self.archives * self.mean_bytes / bytes_per_batch) or 1,
        )

    def tasks(self, cores: int) -> int:
        """Return the number of read tasks. For small archives, each task wave uses all cores."""
        waves = self.portions(MAX_ARCHIVES_PER_TASK * cores, BYTES_PER_TASK * cores)
        return max(
            cores, min(waves * cores, math.ceil(self.archives / MAX_ARCHIVES_PER_TASK))
        )


def estimate_archive_stats(files: DataFrame, root: str) -> ArchiveStats:
    """Get the count and mean size of the distinct `file_path`s under `root` without opening them."""
    spark = files.sparkSession
    root_uri = _to_arrow_uri(spark, root)
    cores = spark.sparkContext.defaultParallelism

    def get_file_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            full_paths = [
                f"{base_path}/{path}" for path in batch["file_path"].to_pylist()
            ]
            sizes = [info.size for info in file_system.get_file_info(full_paths)]
            yield pa.record_batch([sizes], schema=_SIZE_SCHEMA)

    archives = files.select("file_path").repartition(cores, "file_path").distinct()
    sizes = archives.mapInArrow(get_file_sizes, from_arrow_schema(_SIZE_SCHEMA))
    return ArchiveStats(*sizes.agg(count("*"), avg("size")).first())


def read_archives(
    files: DataFrame,
    root: str,
    num_tasks: int | None = None,
    marker: str = "",
    attach: bool = False,
) -> DataFrame:
    """Read the records of each distinct `file_path` under `root`, gzipped or uncompressed.

    Invalid UTF-8 is replaced. A missing or corrupt archive yields its readable records, followed by
    an error row with only `file_path` and `problem` set. Any other error, such as a timeout, fails
    the task so that Spark retries it. Unless `num_tasks` is set, each task reads a few archives to
    keep retries cheap, or as many small archives as fit in `BYTES_PER_TASK`.

    If `marker` is set, a body is left null unless it may contain that keyword, in any case or
    JSON-escaped. This avoids decoding and transferring most of a crawl. If `attach` is true,
    `problem` is set on the archive's last record, if there is one, instead of on a separate row.
    """
    spark = files.sparkSession
    root_uri = _to_arrow_uri(spark, root)
    archives = files.select("file_path").distinct()
    cores = spark.sparkContext.defaultParallelism

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        paths = (path for batch in batches for path in batch["file_path"].to_pylist())
        rows_per_file = (
            _read_archive_rows(file_system, base_path, path) for path in paths
        )
        rows = chain.from_iterable(
            map(_attach_error_to_last_row, rows_per_file) if attach else rows_per_file
        )
        return _to_record_batches(_decode_bodies(rows, marker.lower().encode()))

    return (
        archives.repartition(
            num_tasks or estimate_archive_stats(files, root).tasks(cores)
        )
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        .withColumn("warc_date", col("warc_date").try_cast("timestamp"))
    )


def list_archives(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively list files whose names match the glob, as `file_path`s relative to `root`.

    Listing runs in tasks because Spark's built-in listing skips names that start with `_` or `.`.
    """
    expand_dirs = partial(
        _expand_directories, root_uri=_to_arrow_uri(spark, root), pattern=pattern
    )
    schema = from_arrow_schema(_LISTING_SCHEMA)
    cores = spark.sparkContext.defaultParallelism
    entries = spark.sql("SELECT '' AS file_path, true AS is_folder")
    entries = entries.mapInArrow(
        partial(expand_dirs, levels=_PARALLEL_LISTING_DEPTH), schema
    )
    files = entries.repartition(cores).mapInArrow(
        partial(expand_dirs, levels=math.inf), schema
    )
    return files.select("file_path")


def _to_arrow_uri(spark: SparkSession, root: str) -> str:
    return HadoopDirectory(spark, root).uri.replace("s3a://", "s3://", 1)


def _expand_directories(
    batches: Iterable[pa.RecordBatch], root_uri: str, pattern: str, levels: float
) -> Iterator[pa.RecordBatch]:
    """Pass files through and replace each directory with its contents, up to `levels` deep."""
    file_system, base_path = FileSystem.from_uri(root_uri)

    def expand(entry: dict, levels: float) -> Iterator[dict]:
        if not (entry["is_folder"] and levels):
            yield entry
            return
        for info in file_system.get_file_info(
            FileSelector(f"{base_path}/{entry['file_path']}")
        ):
            is_folder = info.type == FileType.Directory
            if is_folder or fnmatchcase(info.base_name, pattern):
                path = f"{entry['file_path']}/{info.base_name}".lstrip("/")
                yield from expand(
                    {"file_path": path, "is_folder": is_folder}, levels - 1
                )

    entries = (
        e for batch in batches for row in batch.to_pylist() for e in expand(row, levels)
    )
    while chunk := list(islice(entries, _MAX_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)


def _read_archive_rows(
    file_system: FileSystem, base_path: str, path: str
) -> Iterator[dict]:
    full_path = f"{base_path}/{path}"
    try:
        if file_system.get_file_info(full_path).type == FileType.Directory:
            raise CorruptArchiveError("it is a folder")
        for record_no, record in enumerate(_read_file_records(file_system, full_path)):
            yield {"file_path": path, "record_no": record_no, **record}
    except (FileNotFoundError, NotADirectoryError):
        yield {"file_path": path, "problem": "missing"}
    except _CORRUPTION_ERRORS as error:
        yield {"file_path": path, "problem": f"damaged: {error}"}


def _attach_error_to_last_row(rows: Iterator[dict]) -> Iterator[dict]:
    last_row = {}
    for row in rows:
        if last_row and "problem" not in row:
            yield last_row
        last_row = last_row | row if "problem" in row else row
    if last_row:
        yield last_row


def _read_file_records(file_system: FileSystem, full_path: str) -> Iterator[dict]:
    """Read records with Arrow decompression, falling back to the much slower `gzip` on error.

    On error, Arrow discards its buffer and cannot distinguish corruption from a connection failure,
    so `gzip` re-reads the file and resumes after the last record yielded.
    """

    def read_records(decompress: Callable[[BinaryIO], BinaryIO]) -> Iterator[dict]:
        with file_system.open_input_file(full_path) as raw:
            is_gzipped = raw.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            raw.seek(0)
            yield from _parse_warc_records(
                decompress(raw) if is_gzipped else _buffer_stream(raw)
            )

    num_yielded = 0
    try:
        for record in read_records(
            lambda raw: _buffer_stream(pa.CompressedInputStream(raw, "gzip"))
        ):
            num_yielded += 1
            yield record
    except OSError:
        yield from islice(
            read_records(lambda raw: gzip.GzipFile(fileobj=_buffer_stream(raw))),
            num_yielded,
            None,
        )


def _buffer_stream(stream: BinaryIO) -> BinaryIO:
    return io.BufferedReader(stream, _BUFFER_BYTES)


def _parse_warc_records(stream: BinaryIO) -> Iterator[dict]:
    while first_line := stream.readline(_BUFFER_BYTES):
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise CorruptArchiveError(
                "a record does not start with a WARC version line"
            )
        record = {}
        while line := _read_header_line(stream):
            name, _, value = line.partition(b":")
            if column := _HEADER_COLUMNS.get(name.lower()):
                record[column] = value.strip().decode(errors="replace")
        length = record.pop("length", "")
        if not length.isdecimal():
            raise CorruptArchiveError("a record has no valid Content-Length")
        record["body"] = _read_exactly(stream, int(length))
        yield record


def _read_header_line(stream: BinaryIO) -> bytes:
    line = stream.readline(_BUFFER_BYTES)
    if len(line) == _BUFFER_BYTES:
        raise CorruptArchiveError("a header line does not end")
    return line.strip()


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        chunk = stream.read(min(length, _BUFFER_BYTES))
        if not chunk:
            raise CorruptArchiveError("the last record is cut short")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _decode_bodies(rows: Iterable[dict], marker: bytes) -> Iterator[dict]:
    for row in rows:
        body = row.pop("body", None)
        if body is not None and (
            not marker or marker in body.lower() or _ASCII_ESCAPE_PATTERN.search(body)
        ):
            row["body"] = body.decode(errors="replace")
        yield row


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, num_chars = [], 0
    for row in rows:
        batch.append(row)
        num_chars += len(row.get("body", ""))
        if num_chars >= _MAX_BATCH_CHARS or len(batch) >= _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, num_chars = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
