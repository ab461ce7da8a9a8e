"""WARC archives that are read through an index instead of by scanning.

An archive is a directory with ``records/*.warc.gz`` and a Parquet table ``index`` that stores each
record's file, offset, length, URL and digest. To read, filter the index like any DataFrame. The
selected entries are sorted, and nearby records are coalesced into a few byte-range reads.
Files written by other crawlers are scanned once to build their index.

Each task attempt writes uniquely named files, and only the attempt that Spark commits is indexed.
A lost executor can therefore leave an orphaned file, but never a duplicate or truncated record.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ullage.functions.columns import pushdown_barrier
from ullage.llm.text_joins import join_to_texts
from ullage.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    decode_record,
    encode_record,
    parse_record,
    parse_target_url,
)
from ullage.llm.warc_scan import (
    list_files,
    drop_nested_records,
    scan_byte_range,
    validate_byte_coverage,
)
from ullage.operators.joins import salted_join
from ullage.sources.files import Folder, escape_glob_path
from ullage.sources.workspace import materialize, scratch

INDEX_SCHEMA = (
    "page_id bigint, url string, payload_digest string, record_type string, refers_to bigint, "
    "file string, offset bigint, length bigint"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, payload binary"
)

MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**22

_TASK_BYTES = 2**27
_BATCH_ROWS = 4096
_DIGEST_KEYS = ["digest_high", "digest_low"]


class WarcArchive:
    """An indexed WARC archive in a directory that is accessible from every cluster node.

    The WARC files may live in a separate directory, ``records_path``, such as a read-only crawl.
    """

    def __init__(self, spark: SparkSession, path: str, records_path: str | None = None):
        self.spark = spark
        self._index = Folder(spark, path) / "index"
        self._records = Folder(spark, records_path or Folder(spark, path) / "records")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        max_file_bytes: int = 2**30,
    ) -> None:
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        The payload is the full HTML in UTF-8, or empty if ``html`` is null. Identical payloads of
        at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as
        the response and the others as revisits. Rows tied for that ID are all responses, and a null
        ID sorts lowest. A null URL is written as ``about:blank``. Other columns are ignored.
        """
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        hashed_pages = pages.select(
            F.col("page_id").cast("long"),
            "url",
            payload.alias("payload"),
            pushdown_barrier(payload_digest=F.sha1(payload)),
        ).withColumns(
            {key: F.xxhash64(F.lit(key), "payload_digest") for key in _DIGEST_KEYS}
        )
        duplicate_digests = (
            hashed_pages.where(F.length("payload") >= min_revisit_bytes)
            .groupBy(_DIGEST_KEYS)
            .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        self._records.create()
        base_uri = self._records.uri()
        date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        arrow_schema = _arrow_schema(INDEX_SCHEMA)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _iter_batches(
                _write_records(_iter_rows(batches), base_uri, date, max_file_bytes),
                arrow_schema,
            )

        with scratch(self.spark, "warc") as workspace:
            responses, metrics = workspace.measured(duplicate_digests, "responses")
            joined = join_to_texts(
                hashed_pages, responses, _DIGEST_KEYS, fact_count=metrics["rows"]
            )
            refers_to = F.nullif("response_id", "page_id").alias("refers_to")
            records = joined.select(
                "page_id", "url", "payload", "payload_digest", refers_to
            )
            records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(self._index)

    def build_index(self, stretch_bytes: int = 2**26) -> None:
        """Index the responses and revisits in existing files, scanning splits of ``stretch_bytes``.

        Each record must be a separate gzip member, as is standard for crawlers. A file containing
        anything else, such as a truncated record, raises an error that names it. Records from other
        writers have no ``page_id`` or ``refers_to``; their revisits are resolved by digest.
        """
        files = list_files(self._records)
        schema = f"{INDEX_SCHEMA}, stretch bigint"
        base_uri = self._records.uri()
        arrow_schema = _arrow_schema(schema)
        split_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(stretch_bytes))
        splits = files.where("size > 0").select(
            "file", F.explode(split_offsets).alias("stretch")
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _iter_batches(
                _scan_records(_iter_rows(batches), base_uri, stretch_bytes),
                arrow_schema,
            )

        with scratch(self.spark, "warc-scan") as workspace:
            candidates = splits.repartition(max(splits.count(), 1)).mapInArrow(
                scan_partition, schema
            )
            records = drop_nested_records(workspace.table(candidates, "found"))
            validate_byte_coverage(files, records)
            pages = records.where(F.col("record_type").isin(RESPONSE, REVISIT))
            pages.select(StructType.fromDDL(INDEX_SCHEMA).names).write.parquet(
                self._index
            )

    def index(self) -> DataFrame:
        """Return the index, with one entry per record."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(
            escape_glob_path(self._index)
        )

    def read(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given index entries and verify their digests.

        All columns except ``url`` come from the WARC files. A revisit's ``payload`` is null.
        """
        return self._fetch(entries).drop("wanted_id")

    def read_pages(self, entries: DataFrame) -> DataFrame:
        """Return ``(page_id, url, html)`` for the given index entries.

        A revisit resolves to its response's HTML, or null if the response is not in the archive.
        Invalid UTF-8 becomes replacement characters; use :meth:`read` to get the raw bytes.
        """
        location = F.min(F.struct("file", "offset", "length")).alias("place")
        responses = self.index().where(F.col("record_type") == RESPONSE)
        locations = (
            responses.groupBy("payload_digest")
            .agg(location)
            .select("payload_digest", "place.*")
        )
        requested = entries.select("page_id", "url", "payload_digest")
        joined = materialize(
            salted_join(requested, locations, ["payload_digest"]), "wanted-pages"
        )
        fetched_pages = self._fetch(joined.where(F.isnotnull("file"))).selectExpr(
            "wanted_id AS page_id", "url", "make_valid_utf8(string(payload)) AS html"
        )
        return fetched_pages.union(
            joined.where(F.isnull("file")).select("page_id", "url", F.lit(None))
        )

    def _fetch(self, entries: DataFrame) -> DataFrame:
        """Fetch records, range-partitioned by file and offset, scaling partitions with total bytes."""
        schema = f"{RECORD_SCHEMA}, wanted_id bigint"
        base_uri = self._records.uri()
        arrow_schema = _arrow_schema(schema)
        (total_bytes,) = entries.agg(F.zeroifnull(F.sum("length"))).first()
        num_partitions = max(
            math.ceil(total_bytes / _TASK_BYTES),
            self.spark.sparkContext.defaultParallelism,
        )
        return (
            entries.select("file", "offset", "length", "page_id", "url")
            .repartitionByRange(num_partitions, "file", "offset", "page_id")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                lambda batches: _iter_batches(
                    _read_records(_iter_rows(batches), base_uri), arrow_schema
                ),
                schema,
            )
        )


def coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby entries, sorted by file and offset, so that each group needs one range read."""
    group = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end_offset(group[-1]) > MAX_GAP_BYTES
            or _end_offset(entry) - group[0]["offset"] > MAX_READ_BYTES
            or len(group) == _BATCH_ROWS
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _write_records(
    pages: Iterator[dict], base_uri: str, date: str, max_bytes: int
) -> Iterator[dict]:
    """Write pages to new files, rolling over at ``max_bytes``, and yield an index entry per page."""
    fs, path = _resolve_filesystem(base_uri)
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with fs.open_output_stream(
            f"{path}/{filename}", None, buffer_size=2**20
        ) as out:
            for page in chain([first_page], pages):
                member = encode_record(
                    record := _page_to_record(page), page["url"], date
                )
                out.write(member)
                location = {
                    "url": page["url"],
                    "file": filename,
                    "offset": offset,
                    "length": len(member),
                }
                yield record._replace(payload=None)._asdict() | location
                offset += len(member)
                if offset >= max_bytes:
                    break


def _read_records(entries: Iterator[dict], base_uri: str) -> Iterator[dict]:
    """Yield the record for each index entry. Entries must be sorted by file and offset."""
    fs, path = _resolve_filesystem(base_uri)
    for group in coalesce_ranges(entries):
        start = group[0]["offset"]
        with fs.open_input_file(f"{path}/{group[0]['file']}") as source:
            buffer = memoryview(source.read_at(_end_offset(group[-1]) - start, start))
        for entry in group:
            record = decode_record(
                buffer[entry["offset"] - start : _end_offset(entry) - start]
            )
            yield record._asdict() | {
                "url": entry["url"],
                "wanted_id": entry["page_id"],
            }


def _scan_records(
    splits: Iterator[dict], base_uri: str, stretch_bytes: int
) -> Iterator[dict]:
    """Yield an index entry per record. Malformed records are skipped, leaving a gap in byte coverage."""
    fs, path = _resolve_filesystem(base_uri)
    for split in splits:
        with fs.open_input_file(f"{path}/{split['file']}") as source:
            for offset, length, raw_record in scan_byte_range(
                source, split["stretch"], stretch_bytes
            ):
                location = {
                    "url": parse_target_url(raw_record),
                    "offset": offset,
                    "length": length,
                }
                with suppress(ValueError):
                    yield parse_record(raw_record)._replace(
                        payload=None
                    )._asdict() | location | split


def _page_to_record(page: dict) -> Record:
    metadata = page["page_id"], len(page["payload"]), page["payload_digest"]
    if page["refers_to"] is None:
        return Record(*metadata, RESPONSE, None, page["payload"])
    return Record(*metadata, REVISIT, page["refers_to"], None)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _iter_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches limited by row count and total payload size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"")
        if buffered_bytes >= MAX_READ_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, which is unescaped and uses ``s3a`` for S3."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
