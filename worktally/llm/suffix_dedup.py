"""Byte-level substring deduplication using distributed prefix doubling.

Positions are numbered across the corpus in document order. Two positions have the same rank if and only if their
suffixes start with the same ``width`` bytes. Each pass pairs every rank with the rank ``width`` bytes ahead, sorts the
pairs in Spark and reranks them, which doubles the width (Manber and Myers, 1993). Positions with a unique rank are
discarded (Dementiev et al., 2008). Iteration stops when no positions remain or the target width is reached.

The rank of a group of suffixes is its earliest position. This loses lexicographic order, which deduplication does not
need, but has two benefits: a position is a duplicate if and only if ``rank < position``, and consecutive positions in
a duplicated passage have consecutive ranks. Ranks are therefore run-length encoded: each row covers ``length``
positions starting at ``position``, with ranks starting at ``rank``. ``position - origin`` is the document offset.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    length,
    sha2,
    struct,
    unhex,
)

from worktally.llm.batches import (
    BLOCK_SIZE,
    Batches,
    mark_group_starts,
    expand_ranges,
    map_rows,
    rebatch_by_key,
)
from worktally.llm.corpus import (
    SPANS_TYPE,
    slices_outside_spans,
    merge_spans,
    settle,
    total_bytes,
    encode_documents,
    with_spans,
)
from worktally.llm.hashing import (
    assign_buckets,
    ngram_fingerprints,
    min_per_key,
    machine_words,
)
from worktally.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    ShufflePlan,
    to_record_array,
    choose_bucket_count,
)
from worktally.llm.winnowing import CHUNK_BYTES, find_candidate_regions
from worktally.operators.keyed import skew_join

# Each partition's positions start at its partition id times this value.
POSITIONS_PER_PARTITION = 1 << 40

# Runs are split at ranks that are multiples of this value, so only runs on the same page can share a rank pair.
RANKS_PER_PAGE = 256

# Only the initial ranking shuffles one record per position. It runs in this many parts to reduce peak disk usage.
INITIAL_RANKING_PARTS = 2

RUN_SCHEMA = "doc_id long, origin long, position long, length long, rank long"
PREFIX_DTYPE = np.dtype([("fingerprint", "u8"), ("position", "i8")])
BACK_REFERENCE_DTYPE = np.dtype([("position", "i8"), ("distance", "i8")])


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, first_width: int = 25
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a smaller offset in the same document.
    Occurrences may overlap, never cross document boundaries, and are matched against the original input. See
    :mod:`worktally.llm.corpus` for the handling of null texts, null or duplicate ids and extra columns. Texts shorter
    than ``min_bytes`` are unchanged. Empty input produces an empty result.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        min_bytes: Minimum length, in bytes, for a repeated substring to count as a duplicate.
        first_width: Initial width for prefix doubling. Prefixes of this width are compared by 64-bit fingerprint.
            A smaller value gives the same result with more passes and shorter runs.

    Returns:
        One row per document with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte spans) and ``kept``
        (the remaining bytes). ``kept`` is binary because a span may end inside a multi-byte character.
    """
    if not 1 <= min_bytes <= CHUNK_BYTES or first_width < 1:
        raise ValueError(
            f"min_bytes must be from 1 to {CHUNK_BYTES}, and first_width at least 1"
        )
    texts = encode_documents(documents)
    regions = settle(find_candidate_regions(texts, min_bytes))
    duplicate_regions = settle(_find_duplicate_regions(regions))
    distinct_regions = regions.join(
        duplicate_regions.hint("shuffle_hash"), ["doc_id", "start"], "left_anti"
    )
    repeats = suffix_ranks(distinct_regions, min_bytes, first_width).filter(
        col("rank") < col("position")
    )
    start = col("position") - col("origin")
    spans = repeats.select(
        "doc_id",
        start.alias("start"),
        (start + col("length") + min_bytes - 1).alias("end"),
    )

    def remove_spans(rows):
        for doc_id, data, doc_spans in rows:
            yield doc_id, len(data), doc_spans, b"".join(
                slices_outside_spans(data, doc_spans)
            )

    texts_with_spans = with_spans(
        texts, settle(merge_spans(spans.unionByName(duplicate_regions)))
    )
    return map_rows(
        texts_with_spans,
        remove_spans,
        f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary",
    )


def suffix_ranks(regions: DataFrame, final_width: int, first_width: int) -> DataFrame:
    """Rank suffixes by their first ``final_width`` bytes and return the runs. Unique suffixes may be omitted."""
    width = min(first_width, final_width)
    indexed_regions = settle(_assign_positions(regions))
    runs = settle(
        _compute_initial_ranks(indexed_regions, width), superseded=indexed_regions
    )
    while width < final_width and not runs.isEmpty():
        offset = min(width, final_width - width)
        pairs = settle(_build_rank_pairs(runs, offset), superseded=runs)
        runs = settle(_rerank(pairs), superseded=pairs)
        width += offset
    return runs


def _find_duplicate_regions(regions: DataFrame) -> DataFrame:
    """Return the spans of regions that exactly duplicate an earlier region. Ranking these would be redundant."""
    end = (col("start") + length("data")).alias("end")
    location = struct("doc_id", "start")
    regions = regions.select(
        "doc_id", "start", end, unhex(sha2("data", 256)).alias("digest")
    )
    first_seen = regions.groupBy("digest").agg(F.min(location).alias("first"))
    return (
        skew_join(regions, first_seen, "digest")
        .filter(location != col("first"))
        .select("doc_id", "start", "end")
    )


def _assign_positions(regions: DataFrame) -> DataFrame:
    """Assign each region a global start ``position``. Regions are never adjacent and each fits in one ``bucket``."""

    def index_partition(rows):
        position = TaskContext.get().partitionId() * POSITIONS_PER_PARTITION
        for doc_id, start, data in rows:
            if position % BLOCK_SIZE + len(data) > BLOCK_SIZE:
                position += -position % BLOCK_SIZE
            yield position // BLOCK_SIZE, doc_id, position - start, position, data
            position += len(data) + 1

    partitioned = regions.select("doc_id", "start", "data").repartitionByRange(
        "doc_id", "start"
    )
    schema = "bucket long, doc_id long, origin long, position long, data binary"
    return map_rows(
        partitioned.sortWithinPartitions("doc_id", "start"), index_partition, schema
    )


def _compute_initial_ranks(regions: DataFrame, width: int) -> DataFrame:
    """Compute the runs for the initial width. Each bucket of regions looks up each distinct prefix only once."""
    spark = regions.sparkSession
    num_bytes = total_bytes(regions)
    prefix_plan = ShufflePlan(
        PREFIX_DTYPE, choose_bucket_count(spark, num_bytes / INITIAL_RANKING_PARTS)
    )
    backref_plan = ShufflePlan(
        BACK_REFERENCE_DTYPE, choose_bucket_count(spark, num_bytes)
    )

    def get_prefixes(part: int) -> DataFrame:
        def pack_prefixes(table: pa.Table) -> pa.Table:
            _, positions, fingerprints = _fingerprint_prefixes(
                table.sort_by("position"), width
            )
            selected_idx = np.flatnonzero(
                fingerprints.astype(np.uint8) % INITIAL_RANKING_PARTS == part
            )
            positions = positions[selected_idx]
            fingerprints = fingerprints[selected_idx]
            is_first = positions == min_per_key(fingerprints, positions)
            prefixes = to_record_array(
                PREFIX_DTYPE, fingerprints[is_first], positions[is_first]
            )
            return pa.table(
                prefix_plan.pack(
                    prefixes,
                    assign_buckets(prefixes["fingerprint"], prefix_plan.buckets),
                )
            )

        return (
            regions.select("bucket", "position", "data")
            .groupBy("bucket")
            .applyInArrow(pack_prefixes, PACKED_BLOCK_SCHEMA)
        )

    def find_backrefs(prefixes: np.ndarray) -> pa.RecordBatch:
        distances = prefixes["position"] - min_per_key(
            prefixes["fingerprint"], prefixes["position"]
        )
        backrefs = to_record_array(
            BACK_REFERENCE_DTYPE,
            prefixes["position"][distances > 0],
            distances[distances > 0],
        )
        return backref_plan.pack(backrefs, backrefs["position"] // BLOCK_SIZE)

    def rank_bucket(table: pa.Table, backref_table: pa.Table) -> pa.Table:
        table, backrefs = table.sort_by("position"), backref_plan.unpack(
            backref_table["parcel"].to_pylist()
        )
        region_idx, positions, fingerprints = _fingerprint_prefixes(table, width)
        distances = np.zeros(BLOCK_SIZE, np.int64)
        distances[backrefs["position"] % BLOCK_SIZE] = backrefs["distance"]
        ranks = min_per_key(fingerprints, positions - distances[positions % BLOCK_SIZE])
        run_starts = np.flatnonzero(mark_group_starts(region_idx, positions - ranks))
        doc_columns = {
            name: table[name].take(region_idx[run_starts])
            for name in ("doc_id", "origin")
        }
        lengths = np.diff(run_starts, append=len(positions))
        return pa.table(
            doc_columns
            | {
                "position": positions[run_starts],
                "length": lengths,
                "rank": ranks[run_starts],
            }
        )

    parts = (
        prefix_plan.per_bucket(get_prefixes(part), find_backrefs, PACKED_BLOCK_SCHEMA)
        for part in range(INITIAL_RANKING_PARTS)
    )
    packed_backrefs = backref_plan.forward(reduce(DataFrame.union, map(settle, parts)))
    return (
        regions.groupBy("bucket")
        .cogroup(packed_backrefs.groupBy("bucket"))
        .applyInArrow(rank_bucket, RUN_SCHEMA)
    )


def _fingerprint_prefixes(
    regions: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, position and fingerprint of every ``width``-byte window within a region."""
    texts = regions["data"].to_pylist()
    bounds = np.cumsum([0, *map(len, texts)])
    region_idx, starts = expand_ranges(bounds[:-1], bounds[1:] - width + 1)
    positions = starts + (regions["position"].to_numpy() - bounds[:-1])[region_idx]
    return (
        region_idx,
        positions,
        ngram_fingerprints(machine_words(b"".join(texts)), starts, width),
    )


def _build_rank_pairs(runs: DataFrame, offset: int) -> DataFrame:
    """Build runs of rank pairs, where ``rank + gap`` is the rank ``offset`` positions ahead.

    Positions with no rank at that offset are dropped.
    """

    def pair_ranks(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, ["doc_id", "origin"]):
            shifts = batch["rank"] - batch["position"]
            first_idx, starts, ends = _merge_adjacent_ranges(
                batch["position"], batch["position"] + batch["length"], shifts
            )
            shifts = shifts[first_idx]
            left, right = expand_ranges(
                np.searchsorted(ends, starts + offset, "right"),
                np.searchsorted(starts, ends + offset),
            )
            low = np.maximum(starts[left], starts[right] - offset) + shifts[left]
            high = np.minimum(ends[left], ends[right] - offset) + shifts[left]
            segment_idx, page = expand_ranges(
                low // RANKS_PER_PAGE, (high - 1) // RANKS_PER_PAGE + 1
            )
            left = left[segment_idx]
            right = right[segment_idx]
            rank = np.maximum(low[segment_idx], page * RANKS_PER_PAGE)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][first_idx[left]],
                    "origin": batch["origin"][first_idx[left]],
                    "position": rank - shifts[left],
                    "length": np.minimum(high[segment_idx], (page + 1) * RANKS_PER_PAGE)
                    - rank,
                    "rank": rank,
                    "gap": offset + shifts[right] - shifts[left],
                    "page": page,
                }
            )

    sorted_runs = runs.repartition("doc_id", "origin").sortWithinPartitions("position")
    return sorted_runs.mapInArrow(pair_ranks, f"{RUN_SCHEMA}, gap long, page long")


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort the pairs, rank each group of equal pairs by its earliest position, and drop pairs that occur only once.

    Identical runs are aggregated before the sort, which bounds the rows per page even for heavily duplicated text.
    """
    distinct_pairs = pairs.groupBy("page", "gap", "rank", "length").agg(
        F.min("position").alias("position"), count("*").alias("copies")
    )
    sorted_pairs = distinct_pairs.repartition("page", "gap").sortWithinPartitions(
        "page", "gap", "rank"
    )
    repeats = sorted_pairs.mapInArrow(
        _find_repeated_pairs, "page long, gap long, low long, high long, shift long"
    )
    low = greatest("rank", "low")
    high = least(col("rank") + col("length"), "high")
    overlaps = pairs.join(repeats, ["page", "gap"]).filter(low < high)
    return overlaps.select(
        "doc_id",
        "origin",
        (col("position") + (low - col("rank"))).alias("position"),
        (high - low).alias("length"),
        (low + col("shift")).alias("rank"),
    )


def _find_repeated_pairs(batches: Batches) -> Batches:
    """Yield the ranges of first ranks whose pair occurs more than once, with the ``shift`` from old to new rank."""
    for batch in rebatch_by_key(batches, ["page", "gap"]):
        # Map each (page, gap) group to a disjoint interval on one axis, then split it into segments at run boundaries.
        offsets = (
            np.cumsum(mark_group_starts(batch["page"], batch["gap"]))
            * (RANKS_PER_PAGE + 1)
            - batch["page"] * RANKS_PER_PAGE
        )
        starts = batch["rank"] + offsets
        bounds = np.union1d(starts, starts + batch["length"])
        run_idx, segment_idx = expand_ranges(
            np.searchsorted(bounds, starts),
            np.searchsorted(bounds, starts + batch["length"]),
        )
        shifts = np.full(len(bounds), np.iinfo(np.int64).max)
        run_by_segment = np.zeros(len(bounds), np.int64)
        np.minimum.at(shifts, segment_idx, (batch["position"] - batch["rank"])[run_idx])
        run_by_segment[segment_idx] = run_idx
        repeat_idx = np.flatnonzero(
            np.bincount(segment_idx, batch["copies"][run_idx]) > 1
        )
        first_idx, low, high = _merge_adjacent_ranges(
            bounds[repeat_idx], bounds[repeat_idx + 1], shifts[repeat_idx]
        )
        rows = run_by_segment[repeat_idx[first_idx]]
        ranges = {
            "low": low - offsets[rows],
            "high": high - offsets[rows],
            "shift": shifts[repeat_idx[first_idx]],
        }
        yield pa.record_batch(
            {"page": batch["page"][rows], "gap": batch["gap"][rows]} | ranges
        )


def _merge_adjacent_ranges(
    starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted, adjacent ranges with the same shift. Return each merged range's first row index, start and end."""
    is_range_start = mark_group_starts(shifts)
    is_range_start[1:] |= starts[1:] != ends[:-1]
    return (
        np.flatnonzero(is_range_start),
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    )
