"""Scan existing WARC files for records, splitting large files across tasks.

Each task looks for gzip members that start in its split (a byte range). It cannot tell whether the
split begins inside a record, whose payload may itself be a WARC file. Candidate records are
therefore checked against the end offsets of the records from earlier splits.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ullage.sources.files import Folder, escape_glob_path

# The gzip magic number, followed by the DEFLATE compression method byte.
_GZIP_MAGIC = b"\x1f\x8b\x08"

_CHUNK_BYTES = 2**14
_READ_AHEAD_BYTES = 2**20


def list_files(folder: Folder) -> DataFrame:
    """Recursively list ``*.warc.gz`` files, returning their relative path (``file``) and ``size``."""
    reader = folder.spark.read.format("binaryFile")
    files = reader.load(
        escape_glob_path(folder.path),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    relative_path = F.substr("path", F.lit(len(folder.uri().rstrip("/")) + 2))
    return files.select(relative_path.alias("file"), F.col("length").alias("size"))


def scan_byte_range(
    source: pa.NativeFile, start: int, length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each candidate record starting in the range."""
    buffer = source.read_at(length + len(_GZIP_MAGIC) - 1, start)

    def iter_chunks(position: int) -> Iterator[bytes]:
        for offset in range(position, len(buffer), _CHUNK_BYTES):
            yield buffer[offset : offset + _CHUNK_BYTES]
        for offset in range(start + len(buffer), source.size(), _READ_AHEAD_BYTES):
            yield source.read_at(_READ_AHEAD_BYTES, offset)

    position = 0
    while (position := buffer.find(_GZIP_MAGIC, position)) >= 0:
        compressed_length, content = _inflate(iter_chunks(position))
        if content.startswith(b"WARC/"):
            yield start + position, compressed_length, content
            position += compressed_length
        else:
            position += 1


def drop_nested_records(candidates: DataFrame) -> DataFrame:
    """Drop candidates that start inside a record from an earlier split (``stretch``) of the same file."""
    file_window = Window.partitionBy("file").orderBy("stretch")
    max_previous_end = F.max("end").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_offsets = (
        candidates.groupBy("file", "stretch")
        .agg(F.max(F.col("offset") + F.col("length")).alias("end"))
        .select("file", "stretch", F.zeroifnull(max_previous_end).alias("covered"))
    )
    return candidates.join(covered_offsets, ["file", "stretch"]).where(
        "offset >= covered"
    )


def validate_byte_coverage(files: DataFrame, records: DataFrame) -> None:
    """Raise ``ValueError`` if the records do not account for every byte of every file."""
    covered_sizes = records.groupBy("file").agg(F.sum("length").alias("size"))
    if (
        corrupt_files := files.join(covered_sizes, ["file", "size"], "anti")
        .orderBy("file")
        .take(10)
    ):
        names = ", ".join(row["file"] for row in corrupt_files)
        raise ValueError(f"not whole sequences of compressed WARC records: {names}")


def _inflate(chunks: Iterator[bytes]) -> tuple[int, bytes]:
    """Return the leading gzip member's compressed length and content, or zero and empty bytes if invalid."""
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    content = []
    bytes_read = 0
    for chunk in chunks:
        try:
            content.append(decompressor.decompress(chunk))
        except zlib.error:
            break
        bytes_read += len(chunk)
        if decompressor.eof:
            return bytes_read - len(decompressor.unused_data), b"".join(content)
    return 0, b""
