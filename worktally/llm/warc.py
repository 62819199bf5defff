"""Reading and writing Zstandard-compressed web archives (WARC).

The reader lists the archives with Spark and splits large ones at frame boundaries, and each task streams its splits
record by record. The writer deduplicates payloads by digest alone, then writes one archive per partition. Tasks access
files through PyArrow, so the folder may be on shared storage, HDFS, S3, GCS or Azure.
"""

import hashlib
import io
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, pairwise
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    sha2,
    struct,
    unhex,
)

from worktally.files import Location
from worktally.llm import warc_format
from worktally.llm.batches import BLOCK_SIZE, batch_by_size, map_rows
from worktally.llm.corpus import (
    deduplicate_by_key,
    configure_text_session,
    settle,
    encode_utf8,
)
from worktally.llm.warc_format import BLANK_LINE, ArchiveError
from worktally.operators.keyed import skew_join

PAGE_URN = "urn:worktally:page:"
DICTIONARY_BYTES = 1 << 16
RECORD_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string, fields map<string, string>, error string"
)


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 28,
    split_bytes: int = 1 << 26,
) -> DataFrame:
    """Read all records from the ``*.warc.zst`` files in a folder, validating framing, headers, lengths and digests.

    Args:
        spark: The Spark session.
        folder: Input folder. The result is empty if it contains no archives or only empty ones.
        strict: Whether a corrupt record fails the job. If false, it produces a row with only ``archive``, ``offset``
            and ``error`` set, and reading continues.
        max_record_bytes: Maximum decompressed record size. Larger records are treated as corrupt.
        split_bytes: Approximate input split size. Larger archives are decoded by multiple tasks, after a single task
            scans the block headers for frame boundaries.

    Returns:
        One row per record with ``archive``, the frame ``offset``, ``record_id``, ``record_type``, ``target_uri``,
        ``refers_to``, all header ``fields`` keyed by lowercase name, and ``payload`` (the block without its HTTP
        header). ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. Revisit records do not
        store the payload, so these two values come from their headers, or are null if unavailable.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    files = configure_text_session(spark).read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst"
    )

    def compute_splits(rows):
        for archive, length in rows:
            split_points = []
            if length > split_bytes:
                with _open_archive(archive) as stream:
                    split_points.extend(
                        warc_format.find_split_points(
                            stream, split_bytes, max_record_bytes
                        )
                    )
            yield from (
                (archive, start, end)
                for start, end in pairwise([0, *split_points, length])
            )

    def read_splits(rows):
        for archive, start, end in rows:
            with _open_archive(archive) as stream:
                for offset, content in warc_format.iter_frames(
                    stream, max_record_bytes, start, end
                ):
                    try:
                        yield archive, offset, *_extract_record_values(content), None
                    except ArchiveError as error:
                        if strict:
                            raise ArchiveError(
                                f"{archive} at byte {offset}: {error}"
                            ) from None
                        yield archive, offset, *[None] * 8, str(error)

    total_bytes = files.select(F.sum("length")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / split_bytes), spark.sparkContext.defaultParallelism
    )
    splits = map_rows(
        files.select("path", "length"),
        compute_splits,
        "archive string, start long, end long",
    )
    return map_rows(splits.repartition(num_partitions), read_splits, RECORD_SCHEMA)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Write one record per page to a new folder and return each ``archive`` with its count of ``records``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as a
    response and the rest as revisit records that refer to it. All other pages are responses. A null ``html`` becomes
    an empty payload and a null ``url`` becomes ``about:blank``. Rows with a null id are dropped, and rows with the
    same id are deduplicated, keeping the greatest ``html`` and ``url``. Extra columns are ignored. Empty input
    produces a folder with no archives.

    Each archive is renamed to its final path only once complete, and a retried task overwrites the output of its
    previous attempt. A ``_SUCCESS`` marker is created after all archives are written.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: Output folder. Must not already exist.
        captured_at: Capture timestamp for every record.
        min_revisit_bytes: Smaller payloads are always stored in full, since a revisit record would save little space.
    """
    target = Location(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists; archives are written to a new folder")
    pages = deduplicate_by_key(pages, "page_id", ["html", "url"]).select(
        "page_id", _target_uri(), encode_utf8("html").alias("payload")
    )
    pages_with_refs = pages.join(
        settle(_find_revisits(pages, min_revisit_bytes)).hint("shuffle_hash"),
        "page_id",
        "left",
    )
    folder, date = target.absolute_path, captured_at.astimezone(UTC).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )

    def write_partition(rows):
        batches = batch_by_size((_build_record(date, *row) for row in rows), len)
        if first_batch := next(batches, None):
            archive = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
            yield archive, _write_archive(
                archive,
                _train_dictionary(first_batch),
                chain(first_batch, chain.from_iterable(batches)),
            )

    target.file_system.mkdirs(target.hadoop_path)
    archives = settle(
        map_rows(pages_with_refs, write_partition, "archive string, records long")
    )
    (target / "_SUCCESS").create_text("")
    return archives


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by :func:`write_archives`."""
    return regexp_extract(record_id, rf"^<{PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _target_uri() -> Column:
    return (
        coalesce(nullif(col("url"), lit("")), lit("about:blank"))
        .cast("binary")
        .alias("uri")
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id`` of each duplicate page, with the id and URI of the page that stores its payload."""
    digest = unhex(sha2("payload", 256)).alias("digest")
    candidates = settle(
        pages.filter(F.length("payload") >= min_bytes).select("page_id", "uri", digest)
    )
    groups = candidates.groupBy("digest").agg(
        F.max(struct("page_id", "uri")).alias("stored"), F.count("*").alias("pages")
    )
    duplicates = skew_join(candidates, groups.filter(col("pages") > 1), "digest")
    revisits = duplicates.filter(col("page_id") != col("stored.page_id"))
    return revisits.select(
        "page_id",
        col("stored.page_id").alias("stored_id"),
        col("stored.uri").alias("stored_uri"),
    )


def _build_record(
    date: str,
    page_id: int,
    uri: bytes,
    payload: bytes,
    stored_id: int | None,
    stored_uri: bytes,
) -> bytes:
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if stored_id is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode_uri(uri),
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if stored_id is None:
        return warc_format.serialize_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": f"<{PAGE_URN}{stored_id}>",
        "WARC-Refers-To-Target-URI": _percent_encode_uri(stored_uri),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.serialize_record(fields | revisit_fields, http_header)


def _percent_encode_uri(uri: bytes) -> str:
    """Percent-encode characters that are invalid in a URI, such as line breaks that would inject a header field."""
    return quote(uri, safe=":/?#[]@!$&'()*+,;=%")


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on an archive's first records. Return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8, level=3
        )
    except zstandard.ZstdError:
        return None


def _write_archive(
    archive: str,
    dictionary: zstandard.ZstdCompressionDict | None,
    records: Iterable[bytes],
) -> int:
    file_system, path = _resolve_filesystem(archive)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    count = 0
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_SIZE
    ) as stream:
        if dictionary:
            stream.write(warc_format.build_dictionary_frame(dictionary.as_bytes()))
        for count, record in enumerate(records, 1):
            stream.write(compressor.compress(record))
    file_system.move(temp_path, path)
    return count


def _extract_record_values(content: bytes | ArchiveError) -> Iterator:
    """Parse a frame's content into the column values from ``record_id`` through ``fields``."""
    if isinstance(content, ArchiveError):
        raise content
    fields, block = warc_format.parse_record(content)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    if fields["warc-type"] == "revisit":
        length_match = re.search(
            rb"(?im)^content-length:[ \t]*(\d{1,18})\s*$", http_header
        )
        digest_field = fields.get("warc-payload-digest")
        algorithm, digest = (
            warc_format.parse_digest(digest_field) if digest_field else (None, None)
        )
        payload_values = (
            None,
            length_match and int(length_match[1]),
            digest.hex() if algorithm == "sha1" else None,
        )
    else:
        warc_format.check_digest(fields, "warc-payload-digest", payload)
        payload_values = payload, len(payload), hashlib.sha1(payload).hexdigest()
    header_values = map(
        fields.get, ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
    )
    return chain(header_values, payload_values, [list(fields.items())])


def _open_archive(archive: str) -> BinaryIO:
    file_system, path = _resolve_filesystem(archive)
    return io.BufferedReader(file_system.open_input_file(path), BLOCK_SIZE)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path string to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", quote(location, safe=":/@"))
    )
