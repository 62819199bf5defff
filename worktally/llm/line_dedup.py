"""Line-level deduplication using content-defined chunking.

A rolling hash is computed over a document's line hashes, and a chunk ends at each line where it has a local minimum.
Each boundary therefore depends only on a few nearby lines: text inserted elsewhere does not shift it, and the interior
of a long passage is chunked identically wherever it occurs. Short passages and the edges of long ones share chunks with
other text, so every sliding window of lines that is not contained in a duplicate chunk is checked as well.

Only chunk and window hashes are counted across the corpus. Passages with a duplicate hash are re-read and compared byte
by byte before anything is removed.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct, when

from worktally.llm.batches import map_rows
from worktally.llm.corpus import (
    SPANS_TYPE,
    join_to_texts,
    slices_outside_spans,
    merge_spans,
    settle,
    encode_utf8,
    encode_documents,
    with_spans,
)
from worktally.llm.hashing import rolling_fingerprints
from worktally.operators.keyed import skew_join

PASSAGE_SCHEMA = (
    "hash long, doc_id long, start long, end long, is_chunk boolean, chunk_start long"
)


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 2, window_lines: int = 2, hash_bits: int = 63
) -> DataFrame:
    """Remove every run of ``min_lines`` consecutive lines that exactly duplicates an earlier run.

    A run is earlier if it is in a document with a smaller ``doc_id``, or ends before the duplicate starts in the same
    document. All passages are matched against the original input. Lines are delimited by line feeds. Blank lines are
    not counted and are removed only inside a duplicate passage. A single repeated line is kept. Null texts, null or
    duplicate ids and extra columns are handled as described in :mod:`worktally.llm.corpus`. Texts with fewer than
    ``min_lines`` lines are unchanged, and empty input produces empty output.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        min_lines: Minimum number of lines in a duplicate passage and in a chunk. Chunks average ``2 * min_lines - 1``
            lines.
        window_lines: Rolling hash window size in lines. Affects chunk boundaries but not the result.
        hash_bits: Width of the passage hashes. Fewer bits cause more byte comparisons but do not affect the result.

    Returns:
        One row per document with ``doc_id``, ``n_lines`` and ``n_removed`` (line counts, including blank lines), the
        removed byte ``spans`` and the remaining ``text``.
    """
    duplicate_spans = find_repeated_lines(documents, min_lines, window_lines, hash_bits)

    def remove_spans(rows):
        for doc_id, data, spans in rows:
            remaining = _lines_outside_spans(data, spans)
            n_lines = data.count(b"\n") + 1
            clipped_spans = [
                span | {"end": min(span["end"], len(data))} for span in spans
            ]
            yield doc_id, n_lines if data else 0, n_lines - remaining.count(
                b"\n"
            ), clipped_spans, remaining[:-1]

    texts_with_spans = with_spans(encode_documents(documents), duplicate_spans)
    result = map_rows(
        texts_with_spans,
        remove_spans,
        f"doc_id long, n_lines long, n_removed long, spans {SPANS_TYPE}, text binary",
    )
    return result.withColumn("text", col("text").cast("string"))


def find_repeated_lines(
    documents: DataFrame, min_lines: int = 2, window_lines: int = 2, hash_bits: int = 63
) -> DataFrame:
    """Find the byte spans that :func:`remove_repeated_lines` removes.

    Returns a materialized DataFrame of ``doc_id`` and ``spans`` for documents that contain duplicates. Each span
    includes the line feed after its last line, even if the text has no trailing line feed.
    """
    if min_lines < 2 or window_lines < 1 or not 1 <= hash_bits <= 63:
        raise ValueError(
            "min_lines must be at least 2, window_lines at least 1, and hash_bits from 1 to 63"
        )
    texts = encode_documents(documents)

    def hash_passages(rows):
        for doc_id, data in rows:
            for start, end, *chunk_info in _iter_passages(
                data, min_lines, window_lines
            ):
                yield xxhash.xxh3_64_intdigest(data[start:end]) >> (
                    64 - hash_bits
                ), doc_id, start, end, *chunk_info

    def find_duplicates(hashed_passages):
        candidates = settle(_load_candidate_content(texts, hashed_passages))
        return settle(_find_duplicate_passages(candidates), candidates)

    passages = settle(map_rows(texts, hash_passages, PASSAGE_SCHEMA))
    duplicate_chunks = find_duplicates(passages.filter("is_chunk"))
    # Skip windows inside duplicate chunks: they are removed with the chunk, and cannot be a first occurrence because
    # the earlier chunk also contains them.
    chunk_keys = duplicate_chunks.select("doc_id", col("start").alias("chunk_start"))
    windows = settle(
        passages.filter(~col("is_chunk")).join(
            chunk_keys, chunk_keys.columns, "left_anti"
        ),
        passages,
    )
    duplicates = duplicate_chunks.union(find_duplicates(windows))
    return settle(merge_spans(duplicates.withColumn("end", col("end") + 1)))


def remove_line_spans(text_col: str, spans_col: str) -> Column:
    """Remove the spans found by :func:`find_repeated_lines` from a text column.

    Rows with null spans return null, and their text is not sent to the Python worker.
    """

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [data and _lines_outside_spans(data, spans)[:-1] for data, spans in rows],
            pa.binary(),
        )

    return remove_spans(
        when(col(spans_col).isNotNull(), encode_utf8(text_col)), spans_col
    ).cast("string")


def line_chunks(
    data: bytes, min_lines: int, window_lines: int
) -> Iterator[tuple[int, int]]:
    """Yield the byte span of each chunk, from the start of its first non-blank line to the end of its last.

    If hashes tie for the minimum, as in a run of identical lines, the chunk ends at the first tied line that gives it
    at least ``min_lines`` lines.
    """
    lines = _get_non_blank_lines(data)
    if len(lines) < min_lines:
        return
    boundaries = [0]
    if len(lines) >= 2 * min_lines:
        hashes = rolling_fingerprints(
            [b""] * (window_lines - 1) + [line for _, line in lines], window_lines
        ).tolist()
        for i in range(min_lines - 1, len(lines) - min_lines):
            is_local_min = hashes[i] == min(hashes[i - min_lines + 1 : i + min_lines])
            if is_local_min and i + 1 - boundaries[-1] >= min_lines:
                boundaries.append(i + 1)
    for start_idx, end_idx in pairwise([*boundaries, len(lines)]):
        last_start, last_line = lines[end_idx - 1]
        yield lines[start_idx][0], last_start + len(last_line)


def _get_non_blank_lines(data: bytes) -> list[tuple[int, bytes]]:
    """Return the byte offset and content of each non-blank line."""
    lines = data.split(b"\n")
    offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    return [(offset, line) for offset, line in zip(offsets, lines) if line.strip()]


def _iter_passages(
    data: bytes, min_lines: int, window_lines: int
) -> Iterator[tuple[int, int, bool, int | None]]:
    """Yield ``(start, end, is_chunk, chunk_start)`` for each chunk and each sliding window of ``min_lines`` lines.

    ``chunk_start`` is the offset of the enclosing chunk, or None if the window crosses a chunk boundary.
    """
    chunks = list(line_chunks(data, min_lines, window_lines))
    yield from ((start, end, True, start) for start, end in chunks)
    lines = _get_non_blank_lines(data)
    for (start, _), (last_start, last_line) in zip(lines, lines[min_lines - 1 :]):
        end = last_start + len(last_line)
        chunk_start, chunk_end = chunks[
            bisect_right(chunks, start, key=itemgetter(0)) - 1
        ]
        yield start, end, False, chunk_start if end <= chunk_end else None


def _lines_outside_spans(data: bytes, spans: Sequence[dict]) -> bytes:
    """Return the lines outside ``spans``. Every line, including the last, ends with a line feed."""
    return b"".join(slices_outside_spans(data + b"\n", spans))


def _load_candidate_content(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the passages whose hash occurs more than once, along with their ``content``."""
    duplicate_hashes = (
        passages.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = skew_join(passages, duplicate_hashes, "hash").groupBy("doc_id")
    candidates = settle(
        candidates.agg(collect_list(struct("start", "end")).alias("passages"))
    )

    def extract_content(rows):
        for doc_id, data, spans in rows:
            yield from (
                (doc_id, span["start"], span["end"], data[span["start"] : span["end"]])
                for span in spans
            )

    return map_rows(
        join_to_texts(texts, candidates),
        extract_content,
        "doc_id long, start long, end long, content binary",
    )


def _find_duplicate_passages(candidates: DataFrame) -> DataFrame:
    """Return passages that start after an identical one ends. Groups and joins on content rather than on a hash."""
    first_ends = candidates.groupBy("content").agg(
        F.min(struct("doc_id", col("end").alias("offset"))).alias("first_end")
    )
    is_duplicate = struct("doc_id", col("start").alias("offset")) > col("first_end")
    return (
        skew_join(candidates, first_ends, "content")
        .filter(is_duplicate)
        .select("doc_id", "start", "end")
    )
