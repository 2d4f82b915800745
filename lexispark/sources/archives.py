"""Read dump archives (tar.gz of NDJSON members) without extracting them.

Archives come as files or as a table with their bytes. Files are read by two Python data sources:
``dump_archive`` yields one row per line of every NDJSON member and ``archive_listing`` one row per
member; paths must be readable from every executor (a shared file system). A gzip stream cannot be
split, so each archive is read by one task, many archives in parallel.

An archive is decompressed twice, first to see that it is whole: a broken download gives one row that
says so, and none of its lines. Lines are streamed, so memory does not depend on a member's size.
"""

from __future__ import annotations

import gzip
import os
import tarfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lexispark.operators.ledger import NDJSON

LINES_SCHEMA = "archive string, shard string, line_no bigint, raw string, error string"
LISTING_SCHEMA = "archive string, member string, ordinal bigint, size_bytes bigint, modified_at timestamp"
# Text bytes of lines that are handed on together.
BATCH_BYTES = 8 << 20


def damage(open_archive: Callable[[], BinaryIO]) -> str | None:
    """What keeps an archive from being a complete gzip-compressed tar, or None."""
    try:
        with open_archive() as file, gzip.open(file) as stream:
            with tarfile.open(fileobj=stream, mode="r|") as tar:
                for _ in tar:
                    pass
            while stream.read(1 << 20):  # the checksum stands at the very end
                pass
    except (OSError, EOFError, zlib.error, tarfile.TarError) as error:
        return f"not a complete archive: {error}"
    return None


def archive_lines(open_archive: Callable[[], BinaryIO]) -> Iterator[tuple[str | None, int | None, str | None, str | None]]:
    """(member, line number, text, error) of every line of an archive's NDJSON members.

    Lines end at line feeds only. One that is not UTF-8 has an error, and its odd bytes are written as
    escapes. A damaged archive gives a single row with nothing but the error.
    """
    broken = damage(open_archive)
    if broken is not None:
        yield None, None, None, broken
        return
    with open_archive() as file, gzip.open(file) as stream, tarfile.open(fileobj=stream, mode="r|") as tar:
        for member in tar:
            if not member.isfile() or NDJSON not in member.name:
                continue
            # A line feed never occurs inside a UTF-8 sequence, so lines are cut before decoding.
            for i, line in enumerate(tar.extractfile(member)):
                line = line.removesuffix(b"\n")
                try:
                    yield member.name, i, line.decode(), None
                except UnicodeDecodeError:
                    yield member.name, i, line.decode(errors="backslashreplace"), "line is not UTF-8"


def lines_of_archives(archives: DataFrame) -> DataFrame:
    """The lines of a table of archives (archive, content), as :func:`read_archives` gives them."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["archive", "shard", "line_no", "raw", "error"]
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            for name, content in zip(batch["archive"], batch["content"]):
                rows, size = [], 0
                for row in archive_lines(lambda: pa.BufferReader(content.as_buffer())):
                    rows.append((name.as_py(), *row))
                    size += len(row[2] or "")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return archives.select("archive", "content").mapInArrow(read, LINES_SCHEMA)


class _ArchivePartition(InputPartition):
    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.path = path


def _paths(options) -> list[str]:
    raw = options.get("paths") or options.get("path") or ""
    return [p for p in raw.split(",") if p]


class _LinesReader(DataSourceReader):
    def __init__(self, paths: list[str]) -> None:
        self.paths = paths

    def partitions(self):
        return [_ArchivePartition(p) for p in self.paths]

    def read(self, partition):
        name = os.path.basename(partition.path)
        for row in archive_lines(lambda: open(partition.path, "rb")):
            yield name, *row


class _ListingReader(_LinesReader):
    def read(self, partition):
        name = os.path.basename(partition.path)
        with tarfile.open(partition.path, mode="r|gz") as tar:
            for ordinal, member in enumerate(tar):
                if member.isfile():
                    yield (name, member.name, ordinal, member.size,
                           datetime.fromtimestamp(member.mtime, tz=timezone.utc))


class DumpArchiveSource(DataSource):
    """``spark.read.format("dump_archive").option("paths", "a.tar.gz,b.tar.gz").load()``."""

    @classmethod
    def name(cls) -> str:
        return "dump_archive"

    def schema(self) -> str:
        return LINES_SCHEMA

    def reader(self, schema):
        return _LinesReader(_paths(self.options))


class ArchiveListingSource(DataSource):
    """``spark.read.format("archive_listing").option("paths", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "archive_listing"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def reader(self, schema):
        return _ListingReader(_paths(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(DumpArchiveSource)
    spark.dataSource.register(ArchiveListingSource)


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines of every NDJSON member of the given archives."""
    register(spark)
    return spark.read.format("dump_archive").option("paths", ",".join(paths)).load()


def list_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Members of the given archives in archive order."""
    register(spark)
    return spark.read.format("archive_listing").option("paths", ",".join(paths)).load()
