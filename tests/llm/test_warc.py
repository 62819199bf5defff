"""Tests for WARC archives: lossless round trips, format compliance and isolation of corrupt records."""

import hashlib
import random
import struct
from datetime import UTC, datetime

import duckdb
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpora import (
    index_by_first_column,
    make_random_text,
    with_clashing_columns,
)
from worktally.llm import queries
from worktally.llm.warc import extract_page_id, read_archives, write_archives

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_warc_record(record_id: int, block: bytes = b"hello", extra: str = "") -> bytes:
    """Build a synthetic WARC record independently of the writer under test."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    return (
        f"{header}{extra}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip_and_long_payloads_are_deduplicated(spark, tmp_path):
    long_text = "é" * 500
    short_text = "x" * 999
    huge_text = make_random_text(1, 80_000)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (page_id, f"http://a.example/{page_id}", long_text) for page_id in (-1, 2, 3, 3)
    ]
    rows += [
        (4, None, short_text),
        (5, "", short_text),
        (6, "u\r\nWARC-Type: é", None),
        (7, "u", fake_header),
        (8, "u", huge_text),
    ]
    archive_dir = str(tmp_path / "with space")
    summary_df = write_archives(
        make_pages_df(spark, [*rows, (None, "u", long_text)]), archive_dir, CAPTURED_AT
    )
    assert sum(row.records for row in summary_df.collect()) == 8

    def make_expected_row(text: str, uri: str, refers_to: int | None = None) -> tuple:
        data = text.encode()
        record_type, payload = ("revisit", None) if refers_to else ("response", data)
        return (
            record_type,
            refers_to,
            uri,
            payload,
            len(data),
            hashlib.sha1(data).hexdigest(),
            "2024-05-06T07:08:09Z",
        )

    columns = [
        "target_uri",
        "payload",
        "payload_bytes",
        "payload_digest",
        col("fields")["warc-date"],
    ]
    id_columns = (
        extract_page_id(col("record_id")),
        "record_type",
        extract_page_id(col("refers_to")),
    )
    assert index_by_first_column(
        read_archives(spark, archive_dir).select(*id_columns, *columns)
    ) == {
        -1: make_expected_row(long_text, "http://a.example/-1", 3),
        2: make_expected_row(long_text, "http://a.example/2", 3),
        3: make_expected_row(long_text, "http://a.example/3"),
        4: make_expected_row(short_text, "about:blank"),
        5: make_expected_row(short_text, "about:blank"),
        6: make_expected_row("", "u%0D%0AWARC-Type:%20%C3%A9"),
        7: make_expected_row(fake_header, "u"),
        8: make_expected_row(huge_text, "u"),
    }


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    rows = [
        (
            page_id,
            "u",
            f"<html>{make_random_text(0, 50)} {make_random_text(page_id, 20)}</html>",
        )
        for page_id in range(300)
    ]
    write_archives(
        make_pages_df(spark, rows).coalesce(1), str(tmp_path / "out"), CAPTURED_AT
    )
    (archive,) = (tmp_path / "out").glob("*.warc.zst")
    data = archive.read_bytes()
    assert data.startswith(DICTIONARY_MAGIC)
    offset = 8 + struct.unpack("<I", data[4:8])[0]
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8:offset]))
    offsets = []
    while offset < len(data):
        assert (
            zstandard.get_frame_parameters(data[offset:]).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        assert decompressor.decompress(data[offset:]).count(b"WARC/1.1\r\n") == 1
        offsets.append(offset)
        offset = len(data) - len(decompressor.unused_data)
    assert (
        sorted(
            row.offset for row in read_archives(spark, str(tmp_path / "out")).collect()
        )
        == offsets
    )
    assert len(offsets) == 300


def test_reads_third_party_archives_with_or_without_dictionary(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        4096,
        [make_warc_record(n, make_random_text(n, 30).encode()) for n in range(200)],
    )
    dictionary_frame = (
        DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    folded_headers = f"X-Note: one\r\n two\r\nWARC-Block-Digest: sha256:{hashlib.sha256(b'hello').hexdigest()}\r\n"
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    (tmp_path / "a.warc.zst").write_bytes(
        dictionary_frame
        + extension_frame
        + compressor.compress(make_warc_record(1, extra=folded_headers))
    )
    (tmp_path / "b.warc.zst").write_bytes(
        zstandard.compress(make_warc_record(2, bytes(400_000)))
    )
    (tmp_path / "c.warc.zst").write_bytes(b"")
    records_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "payload", col("fields")["x-note"]
    )
    assert index_by_first_column(records_df) == {
        "<urn:x:1>": (b"hello", "one two"),
        "<urn:x:2>": (bytes(400_000), None),
    }


def test_large_archive_is_split_across_tasks_at_frame_boundaries(spark, tmp_path):
    # Random bytes are stored uncompressed, so the complete frame embedded in each payload appears verbatim in the archive.
    rng = random.Random(0)
    embedded_frame = zstandard.compress(make_warc_record(-1))
    blocks = [
        rng.randbytes(20_000) + embedded_frame + rng.randbytes(100) for _ in range(40)
    ]
    dictionary = zstandard.train_dictionary(
        4096,
        [make_warc_record(n, make_random_text(n, 30).encode()) for n in range(200)],
    )
    compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
    body = b"".join(
        compress(make_warc_record(record_id, block))
        for record_id, block in enumerate(blocks)
    )
    assert embedded_frame in body
    dictionary_frame = (
        DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary.as_bytes()
    )
    (tmp_path / "a.warc.zst").write_bytes(dictionary_frame + body)

    records_df = read_archives(spark, str(tmp_path), split_bytes=70_000)
    rows = sorted(
        records_df.select(
            "offset", "payload", spark_partition_id().alias("task")
        ).collect()
    )
    assert [row.payload for row in rows] == blocks
    assert len({row.task for row in rows}) >= 8


def test_each_corruption_type_affects_only_one_record(spark, tmp_path):
    # Deliberately corrupt frames, keyed by the expected error message.
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    corrupt_frames = {
        "no WARC header": compress(b"HTTP/1.1 200 OK\r\n\r\n"),
        "missing warc-date": compress(make_warc_record(0).replace(b"WARC-Date", b"X")),
        "malformed header line": compress(make_warc_record(0, extra="no colon\r\n")),
        "content-length 4 does not match": compress(
            make_warc_record(0).replace(b"Length: 5", b"Length: 4")
        ),
        "content-length 5 does not match": compress(
            make_warc_record(0) + make_warc_record(0)
        ),
        "warc-payload-digest does not match": compress(
            make_warc_record(0, extra=f"WARC-Payload-Digest: sha1:{'0' * 40}\r\n")
        ),
        "unreadable digest": compress(
            make_warc_record(0, extra="WARC-Block-Digest: nonsense\r\n")
        ),
        "record of over 1000 bytes": compress(make_warc_record(0, bytes(5000))),
        "checksum": compress(make_warc_record(0))[:-4] + bytes(4),
        "no Zstandard frame": b"stray bytes",
    }
    body = b"".join(
        frame + compress(make_warc_record(record_id))
        for record_id, frame in enumerate(corrupt_frames.values())
    )
    (tmp_path / "a.warc.zst").write_bytes(body + compress(make_warc_record(0))[:-9])
    (tmp_path / "b.warc.zst").write_bytes(DICTIONARY_MAGIC + struct.pack("<I", 99))

    rows = sorted(
        read_archives(
            spark, str(tmp_path), strict=False, max_record_bytes=1000
        ).collect()
    )
    assert [row.record_id for row in rows if not row.error] == [
        f"<urn:x:{n}>" for n in range(len(corrupt_frames))
    ]
    expected_errors = [*corrupt_frames, "ends inside a frame", "unreadable dictionary"]
    assert all(
        expected in error
        for expected, error in zip(
            expected_errors, (row.error for row in rows if row.error), strict=True
        )
    )
    split_df = read_archives(
        spark, str(tmp_path), strict=False, max_record_bytes=1000, split_bytes=200
    )
    assert sorted(split_df.collect()) == rows
    with pytest.raises(PythonException, match="warc.zst at byte 0"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_existing_output_raises(spark, output):
    assert write_archives(make_pages_df(spark, []), output, CAPTURED_AT).collect() == []
    assert read_archives(spark, output).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), output, CAPTURED_AT)


def test_archived_pages_matches_reference_sql_on_sample_data(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS SELECT * FROM '{sample}/pages.parquet'")
    expected = connection.execute(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert expected and sorted(
        queries.archived_pages(spark, sample).collect()
    ) == sorted(expected)
