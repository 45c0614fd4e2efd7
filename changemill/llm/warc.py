"""Write web pages as WARC archives, and read archives of any size in parallel byte ranges.

Tasks open files through Arrow's file systems, so archives can be stored on a shared mount, HDFS or an object store.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from changemill.llm.arrays import rows_to_batches, batches_to_rows
from changemill.llm.frames import limit_arrow_batch_size
from changemill.llm.text import encode_utf8
from changemill.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    digest,
    encode_record,
    encode_message,
    read_records_in_range,
    parse_message,
)
from changemill.sources.files import HadoopFolder
from changemill.sources.scratch import materialize

SPLIT_BYTES = 32 << 20
FILE_BYTES = 1 << 30

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append WARC files to a folder, with one record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the others become revisit records. Null html becomes an empty payload, a null url becomes
    ``about:blank``, and invalid URI characters are percent-encoded. A page with a null id can be a revisit but never
    the target of one. Duplicate rows produce duplicate records. Other columns are ignored, and empty input creates
    the folder without adding files.

    Tasks write to a staging directory and only files from attempts that Spark accepted are committed, so task retries
    create no duplicates.
    """
    spark = pages.sparkSession
    payload = encode_utf8("html")
    records = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    by_content_hash = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_content_hash.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    original_id = F.when(
        ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")
    ).alias("revisits")
    records = records.join(materialize(originals, "originals"), "content", "left")
    records = limit_arrow_batch_size(records).select(
        "page_id", "url", "payload", original_id
    )

    folder = HadoopFolder(spark, path)
    staging_dir = f"_writing-{uuid.uuid4().hex}"
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder.create(staging_dir)
    try:
        staged_files = records.mapInArrow(
            partial(_write_files, f"{folder.uri}/{staging_dir}", date, file_bytes),
            "name string",
        )
        for (name,) in materialize(staged_files, "archives").toLocalIterator():
            folder.move_in(f"{folder.path}/{staging_dir}/{name}", name)
    finally:
        folder.discard(staging_dir)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Recursively read all ``*.warc.gz`` files under a path into a DataFrame with ``RECORD_SCHEMA``.

    Each task scans a split of ``split_bytes`` for the gzip magic bytes, validates a match by decoding records from
    that offset, and reads the records that start in the split. ``payload`` is the record block without any HTTP
    headers. Its size and digest are computed, except for revisit records, which store no payload and report the values
    declared for the original. A corrupt file fails the job with an error that includes its name and the offset.
    """
    all_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = all_files.where("length > 0")
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.select("path", "length", F.explode(starts).alias("start"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // max(split_bytes, SPLIT_BYTES),
        spark.sparkContext.defaultParallelism,
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, length, start in batches_to_rows(batches):
            yield from rows_to_batches(
                _read_split(uri, length, start, min(start + split_bytes, length)),
                RECORD_SCHEMA,
            )

    return splits.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_warc``; return null for any other record id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _build_record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}:{payload_digest}>"


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    payload_digest = digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = encode_message(
        "HTTP/1.1 200 OK", http_headers, payload if original_id is None else b""
    )
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _build_record_id(page_id, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is not None:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _build_record_id(original_id, payload_digest),
        }
    return encode_record(headers, block)


def _write_files(
    uri: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    members = (_encode_page_record(date, *row) for row in batches_to_rows(batches))
    for first_member in members:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        bytes_written = 0
        with file_system.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for member in chain([first_member], members):
                bytes_written += file.write(member)
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def _read_split(uri: str, file_size: int, start: int, stop: int) -> Iterator[tuple]:
    file_system, path = FileSystem.from_uri(quote(uri, ":/@"))
    with io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES) as file:
        try:
            for record in read_records_in_range(file, file_size, start, stop):
                header_names = (
                    "warc-record-id",
                    "warc-type",
                    "warc-target-uri",
                    "warc-refers-to",
                )
                yield uri, record.offset, *map(
                    record.headers.get, header_names
                ), record.headers, *_extract_payload(record)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error


def _extract_payload(record: WarcRecord) -> tuple[bytes, int | None, str | None]:
    is_http = record.headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_message(record.block) if is_http else ({}, record.block)
    )
    if record.headers.get("warc-type") != "revisit":
        return payload, len(payload), digest(payload)
    length = http_headers.get("content-length", "")
    declared_digest = record.headers.get("warc-payload-digest")
    return (
        payload,
        int(length) if length.isdecimal() else None,
        declared_digest and declared_digest.removeprefix("sha1:"),
    )
