"""Prefilter text that cannot be part of a long duplicate substring, before any position is ranked.

Every substring of the target length contains an anchor: an n-gram whose position depends only on the content
(Schleimer et al., "Winnowing", 2003). Equal substrings have equal anchors, so if an anchor is unique in the corpus,
so is every substring that selected it. The filter allows false positives but no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from worktally.llm.batches import Batches, batch_by_size, map_rows, iter_rows
from worktally.llm.corpus import (
    join_to_texts,
    sort_partitions_by_id,
    merge_spans,
    settle,
    total_bytes,
)
from worktally.llm.hashing import (
    GOLDEN_RATIO_64,
    assign_buckets,
    ngram_fingerprints,
    leading_bytes,
    min_per_key,
    machine_words,
)
from worktally.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    ShufflePlan,
    to_record_array,
    choose_bucket_count,
)

# Longer texts and regions are split into overlapping chunks, each covering this many substring start offsets.
CHUNK_BYTES = 1 << 17

# An anchor, the span of the substrings that may have selected it, and whether it is already known to repeat.
ANCHOR_DTYPE = np.dtype(
    [
        ("check", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("length", "i4"),
        ("repeats", "?"),
    ]
)


def find_candidate_regions(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``data`` for the regions that may contain repeated ``width``-byte substrings.

    Every occurrence of a repeated substring, including the first, is fully contained in exactly one region.
    """
    gram = max(1, 2 * width // 3)
    texts = texts.filter(length("data") >= width)
    route = ShufflePlan(
        ANCHOR_DTYPE,
        choose_bucket_count(
            texts.sparkSession, total_bytes(texts) * 2 / (width - gram + 2)
        ),
    )
    anchors = sort_partitions_by_id(texts).mapInArrow(
        partial(_partition_anchors, width=width, gram=gram, route=route),
        PACKED_BLOCK_SCHEMA,
    )
    candidate_spans = route.per_bucket(
        anchors, _find_repeated_anchors, "doc_id long, start int, end int"
    )

    def extract_regions(rows):
        for doc_id, data, spans in rows:
            yield from (
                (doc_id, *chunk)
                for span in spans
                for chunk in _iter_chunks(data, width, **span)
            )

    return map_rows(
        join_to_texts(texts, settle(merge_spans(candidate_spans))),
        extract_regions,
        "doc_id long, start long, data binary",
    )


def _iter_chunks(
    data: bytes, width: int, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each chunk of a span. Exactly one chunk contains each ``width``-byte window."""
    for offset in range(start, end - width + 1, CHUNK_BYTES):
        yield offset, data[offset : min(offset + CHUNK_BYTES + width - 1, end)]


def _partition_anchors(
    batches: Batches, width: int, gram: int, route: ShufflePlan
) -> Batches:
    """Extract anchors and partition them by fingerprint, deduplicating within each block to limit bucket skew."""
    chunks = (
        (doc_id, *chunk)
        for doc_id, data in iter_rows(batches)
        for chunk in _iter_chunks(data, width, 0, len(data))
    )
    for block in batch_by_size(chunks, lambda chunk: len(chunk[2])):
        doc_ids, offsets, texts = zip(*block)
        bounds = np.cumsum([0, *map(len, texts)])
        doc_ids = np.array(doc_ids)
        base_offsets = bounds[:-1] - offsets
        words = machine_words(b"".join(texts))
        starts = _find_minimisers(
            (leading_bytes(words, gram) * GOLDEN_RATIO_64 >> np.uint64(32)).astype(
                np.uint32
            ),
            width - gram + 1,
        )
        chunk_ids = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts + gram <= bounds[chunk_ids + 1]
        starts = starts[in_bounds]
        chunk_ids = chunk_ids[in_bounds]
        span_starts = np.maximum(starts + gram - width, bounds[chunk_ids])
        span_ends = np.minimum(starts + width, bounds[chunk_ids + 1])
        fingerprints = ngram_fingerprints(words, starts, gram)

        first_index = min_per_key(fingerprints, np.arange(len(starts)))
        is_repeated = np.bincount(first_index)[first_index] > 1
        emit_mask = first_index == np.arange(len(starts))
        # Merge each run of consecutive anchors that repeat within the block into the span of its first anchor.
        continues_run = np.zeros(len(starts) + 1, bool)
        continues_run[1:-1] = (
            is_repeated[1:] & is_repeated[:-1] & (chunk_ids[1:] == chunk_ids[:-1])
        )
        is_run_start = is_repeated & ~continues_run[:-1]
        span_ends[is_run_start] = span_ends[is_repeated & ~continues_run[1:]]
        emit_mask |= is_run_start

        anchors = to_record_array(
            ANCHOR_DTYPE,
            fingerprints,
            doc_ids[chunk_ids],
            span_starts - base_offsets[chunk_ids],
            span_ends - span_starts,
            is_repeated,
        )
        yield route.pack(
            anchors[emit_mask], assign_buckets(fingerprints[emit_mask], route.buckets)
        )


def _find_repeated_anchors(anchors: np.ndarray) -> pa.RecordBatch:
    first_index = min_per_key(anchors["check"], np.arange(len(anchors)))
    repeated = anchors[anchors["repeats"] | (np.bincount(first_index)[first_index] > 1)]
    doc_id = repeated["doc_id"].copy()
    start = repeated["start"].copy()
    return pa.record_batch(
        {"doc_id": doc_id, "start": start, "end": start + repeated["length"]}
    )


def _find_minimisers(values: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of values that are the minimum of at least one sliding window of size ``window``."""
    minima = _sliding_extremum(np.minimum, values, window)
    return np.flatnonzero(
        values == _sliding_extremum(np.maximum, np.pad(minima, window - 1), window)
    )


def _sliding_extremum(ufunc: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    current_size = 1
    while current_size < window:
        step = min(current_size, window - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size = current_size + step
    return values
