"""Tests for reading and writing WARC files. All pages, URLs and corrupt data are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from changemill.llm.arrays import rows_to_batches
from changemill.llm.warc import page_id_of, read_warc, write_warc
from changemill.llm.warc_format import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text

# The last field is the ID of the page that the revisit record should refer to, or None for a response record.
PAGES = [
    *(
        (x, f"http://example.org/{x}", f"<p>{generate_text(x, 100)}</p>", None)
        for x in range(10, 50)
    ),
    *(
        (x, "http://example.org/copy", "<p>ä</p>", None if x == -3 else -3)
        for x in range(-3, 3)
    ),
    (60, None, None, None),
    (61, "http://example.org/ü \r\nWARC-Type: forged", "", 60),
    (62, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n", None),
    *[(63, "http://example.org/twice", "a repeated row", None)] * 2,
    (64, "http://example.org/long", generate_text(0, 150_000), None),
    (None, None, "<p>ä</p>", -3),
    (None, None, "no id", None),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(
        [row[:3] for row in rows], "page_id long, url string, html string"
    ).coalesce(2)
    return df.withColumns(
        {name: F.lit(name) for name in ("payload", "content", "original")}
    )


def read_blocks_by_split(data, split_bytes):
    file = io.BytesIO(data)
    starts = range(0, len(data), split_bytes)
    return [
        record.block
        for start in starts
        for record in read_records_in_range(file, len(data), start, start + split_bytes)
    ]


def test_pages_round_trip_exactly_once_with_small_files_and_splits(spark, tmp_path):
    def make_expected_record(page_id, _, html, refers_to):
        payload = (html or "").encode()
        type_and_payload = (
            ("response", payload) if refers_to is None else ("revisit", b"")
        )
        return (
            page_id,
            refers_to,
            *type_and_payload,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )

    archive_dir = tmp_path / "an archive"
    write_warc(make_pages_df(spark, PAGES), str(archive_dir), file_bytes=8000)
    records_df = read_warc(spark, str(archive_dir), split_bytes=3001)
    columns = ("record_type", "payload", "payload_bytes", "payload_digest")
    id_columns = map(page_id_of, ("record_id", "refers_to"))
    assert_same_rows(
        records_df.select(*id_columns, *columns),
        [make_expected_record(*page) for page in PAGES],
    )
    assert (
        records_df.filter(page_id_of("record_id") == 61)
        .first()
        .target_uri.endswith("/%C3%BC%20%0D%0AWARC-Type:%20forged")
    )
    assert len(list(archive_dir.iterdir())) > 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(
        make_pages_df(spark, [(x, None, "ab"[: x % 2 + 1]) for x in range(4)]),
        str(tmp_path),
        min_revisit_bytes=2,
    )
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert_same_rows(revisits_df.select(page_id_of("record_id")), [(3,)])


def test_reads_archives_recursively_and_skips_staging_directories(spark, tmp_path):
    for page_id, subdir in enumerate(
        [".", "segments/1/warc", "segments/2/warc", "_writing-aside"]
    ):
        write_warc(
            make_pages_df(spark, [(page_id, None, "text")]), str(tmp_path / subdir)
        )
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select(page_id_of("record_id")),
        [(0,), (1,), (2,)],
    )


def test_large_payloads_are_emitted_in_small_batches():
    rows = [(bytes(3 << 20),)] * 4 + [(b"small",), (None,)] * 150
    assert [
        len(batch)
        for batch in rows_to_batches(rows, pa.schema({"payload": pa.binary()}))
    ] == [2, 2, 256, 44]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path / "new"))
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 50, 10_000])
def test_each_record_is_read_once_regardless_of_split_boundaries(split_bytes):
    blocks = [b"", b"one", b"\x1f\x8b\x08" * 5, generate_text(1, 40).encode()]
    assert (
        read_blocks_by_split(
            b"".join(encode_record({}, block) for block in blocks), split_bytes
        )
        == blocks
    )


def test_archive_nested_in_payload_is_not_parsed_as_records():
    inner = b"".join(
        encode_record({}, random.Random(x).randbytes(3000)) for x in range(40)
    )
    outer = gzip.compress(gzip.decompress(encode_record({}, inner)), compresslevel=0)
    assert inner[:9000] in outer
    data = encode_record({}, b"first") + outer + encode_record({}, b"last")
    assert read_blocks_by_split(data, 7000) == [b"first", inner, b"last"]


@pytest.mark.parametrize("split_bytes", [40, 97, 10_000])
def test_corrupt_gzip_member_always_raises(split_bytes):
    members = [encode_record({}, generate_text(x, 10).encode()) for x in range(4)]
    for index in range(4):
        for corrupted in (b"?" + members[index][1:], members[index][:-9]):
            with pytest.raises(CorruptArchiveError):
                read_blocks_by_split(
                    b"".join([*members[:index], corrupted, *members[index + 1 :]]),
                    split_bytes,
                )
