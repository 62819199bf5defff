"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

An item that allows k edits is split into k + 1 pieces, so any match must contain at least one piece exactly. One
Aho-Corasick automaton finds the pieces of all items in a single pass over a text, and Myers' bit-parallel algorithm
(1999) computes the edit distance around each hit. The texts are never shuffled.
"""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    struct,
)

from worktally.llm.batches import map_rows
from worktally.llm.corpus import (
    configure_text_session,
    settle,
    encode_utf8,
    encode_documents,
)
from worktally.operators.ordered import with_running_aggregates

WORD_PATTERN = re.compile(r"\w+")
MATCH_SCHEMA = "doc_id long, item_id long, distance int"


def find_benchmark_items(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    max_error_rate: float = 0.2,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the minimum word-level edit ``distance`` for each item found in a document.

    Words are runs of letters and digits, compared after Unicode normalization and case folding. Items with a null id
    or no words never match, and very short items match wherever their words occur. Rows with the same ``item_id`` are
    variants of one item. Null texts, null or duplicate ids and extra columns in the documents are handled as described
    in :mod:`worktally.llm.corpus`. The result is empty if either input is empty.

    Args:
        documents_df: ``doc_id`` and ``text``.
        benchmark_df: ``item_id`` and ``text``.
        max_error_rate: Maximum edits per word of an item. The total per item is rounded down.
        block_bytes: Maximum bytes of benchmark text per broadcast, exceeded by at most one item. A larger benchmark
            takes one pass over the documents per block, with the same result.
    """
    _validate_settings(max_error_rate, block_bytes)
    texts_df = encode_documents(documents_df)
    match_dfs = [documents_df.sparkSession.createDataFrame([], MATCH_SCHEMA)]
    match_dfs += [
        _find_block_matches(texts_df, block_bc, max_error_rate)
        for block_bc in _broadcast_item_blocks(benchmark_df, block_bytes)
    ]
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(F.min("distance").alias("distance"))
    )


def drop_contaminated(
    df: DataFrame,
    benchmark_df: DataFrame,
    max_error_rate: float = 0.2,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop rows whose ``text`` matches a benchmark item, as defined by :func:`find_benchmark_items`.

    All columns are preserved and the rows are not shuffled. Each row is checked independently, regardless of its id.
    Rows with null text are kept, an empty benchmark drops nothing, and empty input gives empty output. The remaining
    rows are staged in shared storage between benchmark blocks.
    """
    _validate_settings(max_error_rate, block_bytes)
    configure_text_session(df.sparkSession)
    staged_df = None
    for block_idx, block_bc in enumerate(
        _broadcast_item_blocks(benchmark_df, block_bytes)
    ):
        if block_idx:
            df = staged_df = settle(df, superseded=staged_df)
        df = df.filter(_is_clean(encode_utf8("text"), block_bc, max_error_rate))
    return df


def flag_contaminated(documents_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``closest_item`` and its ``distance`` for each document.

    Ties are broken by the smallest item id. Clean documents have 0 items and null ``closest_item`` and ``distance``.
    """
    closest = F.min(struct("distance", "item_id")).alias("closest")
    summary_df = matches_df.groupBy("doc_id").agg(count("*").alias("n_items"), closest)
    doc_ids_df = documents_df.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids_df.join(summary_df, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        col("closest.item_id").alias("closest_item"),
        "closest.distance",
    )


def _validate_settings(max_error_rate: float, block_bytes: int) -> None:
    if not 0 <= max_error_rate < 1 or block_bytes < 1:
        raise ValueError(
            "max_error_rate must be at least 0 and below 1, and block_bytes at least 1"
        )


def _broadcast_item_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast item ids and texts in blocks of at most ``block_bytes`` plus one item."""
    items_df = (
        benchmark_df.select(
            col("item_id").cast("long"), encode_utf8("text").alias("data")
        )
        .dropna()
        .distinct()
    )
    items_df = with_running_aggregates(
        items_df, [], ["item_id", "data"], sums={"before": length("data")}
    )
    items_df = settle(
        items_df.select(
            "item_id", "data", floor(col("before") / block_bytes).alias("block")
        )
    )
    for (block_id,) in sorted(items_df.select("block").distinct().collect()):
        block_df = items_df.filter(col("block") == block_id).drop("block")
        yield benchmark_df.sparkSession.sparkContext.broadcast(
            [tuple(item) for item in block_df.collect()]
        )


def _is_clean(data: Column, block_bc: Broadcast, max_error_rate: float) -> Column:
    @arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex(block_bc.value, max_error_rate)
        for texts in batches:
            yield pa.array(
                [
                    not any(index.matches(tokenize_words(text)))
                    for text in texts.to_pylist()
                ],
                pa.bool_(),
            )

    return is_clean(data)


def _find_block_matches(
    texts_df: DataFrame, block_bc: Broadcast, max_error_rate: float
) -> DataFrame:
    def search_partition(rows):
        index = PieceIndex(block_bc.value, max_error_rate)
        return (
            (doc_id, *match)
            for doc_id, data in rows
            for match in index.matches(tokenize_words(data))
        )

    try:
        return settle(map_rows(texts_df, search_partition, MATCH_SCHEMA))
    finally:
        block_bc.destroy()


class PieceIndex:
    """An Aho-Corasick index of benchmark item pieces for approximate matching."""

    def __init__(self, items: Iterable[tuple[int, bytes]], max_error_rate: float):
        self.items: list[tuple[int, list[str], int]] = []
        postings_by_piece = defaultdict(list)
        for item_id, data in items:
            if words := tokenize_words(data):
                max_edits = math.floor(round(max_error_rate * len(words), 9))
                for piece in range(max_edits + 1):
                    start, end = (
                        len(words) * boundary // (max_edits + 1)
                        for boundary in (piece, piece + 1)
                    )
                    postings_by_piece[_join_padded(words[start:end])].append(
                        (len(self.items), end)
                    )
                self.items.append((item_id, words, max_edits))
        self.pieces = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self.pieces.add_word(piece, postings)
        self.pieces.make_automaton()

    def matches(self, words: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield the id and minimum edit distance of each item that occurs in ``words`` within its edit limit."""
        for item_idx, starts in self._alignments(words).items():
            item_id, pattern, max_edits = self.items[item_idx]
            windows = _merge_windows(
                (max(start - max_edits, 0), start + len(pattern) + max_edits)
                for start in sorted(starts)
            )
            distance = min(
                min_edit_distance(pattern, words[start:end]) for start, end in windows
            )
            if distance <= max_edits:
                yield item_id, distance

    def _alignments(self, words: Sequence[str]) -> dict[int, set[int]]:
        """Return each item's candidate start offsets in ``words``, assuming no edits before the matched piece."""
        text = _join_padded(words)
        starts = defaultdict(set)
        char_offset = word_offset = 0
        for match_end, postings in self.pieces.iter(text) if self.items else ():
            char_offset, word_offset = match_end, word_offset + text.count(
                " ", char_offset, match_end
            )
            for item_idx, piece_end in postings:
                starts[item_idx].add(word_offset - piece_end)
        return starts


def tokenize_words(data: bytes) -> list[str]:
    """Split UTF-8 text into normalized, case-folded runs of letters and digits."""
    return WORD_PATTERN.findall(
        unicodedata.normalize("NFKC", data.decode(errors="replace")).casefold()
    )


def min_edit_distance(pattern: Sequence[str], words: Sequence[str]) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any contiguous slice of ``words``.

    Uses Myers' algorithm. Each column of the distance matrix is stored as two bit vectors of positive and negative
    vertical deltas (``vp``, ``vn``). ``hp`` and ``hn`` are the horizontal deltas; ``d0`` marks zero diagonal deltas.
    """
    match_masks: dict[str, int] = defaultdict(int)
    for row, word in enumerate(pattern):
        match_masks[word] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for word in words:
        match_or_vn = match_masks.get(word, 0) | vn
        d0 = ((match_or_vn & vp) + vp ^ vp) | match_or_vn
        hp, hn = (vn | ~(d0 | vp)) & full_mask, vp & d0
        distance += (hp >> last_row) - (hn >> last_row)
        min_distance = min(min_distance, distance)
        vn = hp << 1 & d0 & full_mask
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
    return min_distance


def _join_padded(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows so that no word is verified twice for one item. The input must be sorted."""
    merged: list[list[int]] = []
    for start, end in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
