"""Cross-document passage deduplication using relative Lempel-Ziv parsing.

Each document is split into overlapping blocks of words, which serve as references for later documents. A block is
greedily factorized against the suffix array of a reference (Kuruppu et al., 2010), and long factors become duplicate
spans. A greedy parse can split a long match in two, so windows that cross factor boundaries are checked too.

To avoid a quadratic all-pairs comparison, an index of window fingerprints generates candidate pairs: for each window
of a block, one earlier block with a matching fingerprint. No other reference could add a span. The index is only used
for candidate generation; spans come from comparing the actual words.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise, repeat
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from worktally.llm.batches import (
    BLOCK_SIZE,
    Batches,
    mark_group_starts,
    batch_by_size,
    map_rows,
    iter_rows,
)
from worktally.llm.corpus import (
    SPANS_TYPE,
    join_to_texts,
    slices_outside_spans,
    sort_partitions_by_id,
    merge_spans,
    settle,
    total_bytes,
    encode_documents,
    with_spans,
)
from worktally.llm.hashing import (
    assign_buckets,
    min_per_key,
    rolling_fingerprints,
    row_fingerprints,
)
from worktally.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    ShufflePlan,
    to_record_array,
    choose_bucket_count,
)

# Only used to size the index buckets. Text made of one-letter words triples the bucket size.
AVG_BYTES_PER_WORD = 6

WINDOW_DTYPE = np.dtype([("fingerprint", "u8"), ("doc_id", "i8"), ("block", "i4")])
CANDIDATE_PAIR_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("block", "i4"),
        ("reference_id", "i8"),
        ("reference_block", "i4"),
    ]
)
CANDIDATE_PAIR_SCHEMA = "doc_id long, block int, reference_id long, reference_block int"


class ReferenceBlock:
    """A block of words and its suffix array. Each word is encoded as one character, so phrases compare as strings."""

    LITERAL = "\0"

    def __init__(self, words: Sequence[bytes]):
        self.symbols = {
            word: chr(code) for code, word in enumerate(dict.fromkeys(words), 1)
        }
        self.text = self.spell(words)
        self.suffixes = sorted(range(len(words)), key=self._suffix)

    def spell(self, words: Sequence[bytes]) -> str:
        """Encode words with this block's symbol table, mapping unknown words to ``LITERAL``."""
        return "".join(map(self.symbols.get, words, repeat(self.LITERAL)))

    def factors(self, phrase: str, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Greedily factorize a literal-free range. Each factor is the longest prefix that occurs in this block."""
        while start < end:
            remaining = phrase[start:end]
            insertion_point = bisect_left(self.suffixes, remaining, key=self._suffix)
            neighbours = self.suffixes[
                max(insertion_point - 1, 0) : insertion_point + 1
            ]
            length = max(
                len(commonprefix((remaining, self._suffix(suffix))))
                for suffix in neighbours
            )
            yield start, start + length
            start += length

    def duplicate_spans(
        self, words: Sequence[bytes], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield word spans that together cover exactly the windows of ``words`` that also occur in this block."""
        phrase = self.spell(words)
        # Factors never contain literals, so only parse literal-free segments of at least min_words.
        for segment in re.finditer(f"[^{self.LITERAL}]{{{min_words},}}", phrase):
            factors = list(self.factors(phrase, *segment.span()))
            yield from (
                (start, end) for start, end in factors if end - start >= min_words
            )
            # Factors are longest matches, so a match that starts inside one cannot extend past the next.
            for (left_start, boundary), (_, right_end) in pairwise(factors):
                starts = range(
                    max(left_start, boundary - min_words) + 1,
                    min(boundary, right_end - min_words + 1),
                )
                match_starts = [
                    start
                    for start in starts
                    if phrase[start : start + min_words] in self.text
                ]
                if match_starts:
                    yield match_starts[0], match_starts[-1] + min_words

    def _suffix(self, start: int) -> str:
        return self.text[start:]


def remove_copied_passages(
    documents: DataFrame, min_words: int = 50, block_words: int = 512
) -> DataFrame:
    """Remove every window of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Repeats within a single document are kept,
    and all windows are matched against the original input. See :mod:`worktally.llm.corpus` for the handling of null
    texts, null or duplicate ids and extra columns. Texts shorter than ``min_words`` keep all their words. Empty input
    produces an empty result.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        min_words: Minimum length, in words, for a shared passage to count as a duplicate.
        block_words: Number of windows that start in each block. Bounds the cost of a parse without affecting results.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``spans`` (the maximal removed word spans) and ``text``
        (the remaining words joined by single spaces).
    """
    if min_words < 1 or block_words < 1:
        raise ValueError("min_words and block_words must be at least 1")
    texts = encode_documents(documents)
    candidates = settle(_find_candidate_pairs(texts, min_words, block_words))
    blocks = settle(_get_candidate_blocks(texts, candidates, min_words, block_words))
    references = blocks.toDF("reference_id", "reference_block", "reference")
    # A sort-merge join keeps each reference's rows contiguous, and Spark splits skewed references across tasks.
    pairs = candidates.join(blocks, ["doc_id", "block"]).join(
        references.hint("merge"), references.columns[:2]
    )

    def parse(rows):
        for data, group in groupby(rows, itemgetter(0)):
            reference = ReferenceBlock(data.split())
            for _, doc_id, block, words in group:
                for start, end in reference.duplicate_spans(words.split(), min_words):
                    yield doc_id, block * block_words + start, block * block_words + end

    def remove_spans(rows):
        for doc_id, data, doc_spans in rows:
            words = data.split()
            yield doc_id, len(words), doc_spans, b" ".join(
                chain.from_iterable(slices_outside_spans(words, doc_spans))
            )

    spans = map_rows(
        pairs.select("reference", "doc_id", "block", "words"),
        parse,
        "doc_id long, start long, end long",
    )
    texts_with_spans = with_spans(texts, settle(merge_spans(spans)))
    result = map_rows(
        texts_with_spans,
        remove_spans,
        f"doc_id long, n_words long, spans {SPANS_TYPE}, text binary",
    )
    return result.withColumn("text", col("text").cast("string"))


def _find_candidate_pairs(
    texts: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Pair each block with reference blocks that together cover every window it shares with earlier documents."""
    num_buckets = choose_bucket_count(
        texts.sparkSession, total_bytes(texts) / AVG_BYTES_PER_WORD
    )
    window_plan = ShufflePlan(WINDOW_DTYPE, num_buckets)
    pair_plan = ShufflePlan(CANDIDATE_PAIR_DTYPE, num_buckets)
    partition_windows = partial(
        _partition_windows,
        min_words=min_words,
        block_words=block_words,
        route=window_plan,
    )
    windows = sort_partitions_by_id(texts).mapInArrow(
        partition_windows, PACKED_BLOCK_SCHEMA
    )
    pairs = window_plan.per_bucket(
        windows,
        partial(_pair_with_first_occurrences, route=pair_plan),
        PACKED_BLOCK_SCHEMA,
    )
    return pair_plan.per_bucket(pairs, _deduplicate_pairs, CANDIDATE_PAIR_SCHEMA)


def _partition_windows(
    batches: Batches, min_words: int, block_words: int, route: ShufflePlan
) -> Batches:
    """Partition windows by fingerprint, deduplicating map-side to avoid bucket skew.

    Within a group of documents, a window is emitted only for the first document that contains it. Later documents in
    the group can be parsed against that one without an index lookup. The two blocks are emitted under a fingerprint
    unique to the pair, once regardless of how many windows they share.
    """
    documents = (
        (doc_id, rolling_fingerprints(data.split(), min_words))
        for doc_id, data in iter_rows(batches)
    )
    for group in batch_by_size(
        documents, lambda document: 1 + len(document[1]), BLOCK_SIZE // 2
    ):
        windows = np.concatenate(
            [
                to_record_array(
                    WINDOW_DTYPE, hashes, doc_id, np.arange(len(hashes)) // block_words
                )
                for doc_id, hashes in group
            ]
        )
        first_idx = min_per_key(windows["fingerprint"], np.arange(len(windows)))
        in_later_doc = windows["doc_id"] != windows["doc_id"][first_idx]
        repeats = windows[
            ~in_later_doc & (windows["block"] != windows["block"][first_idx])
        ]
        _, unique_idx = np.unique(
            repeats["fingerprint"] + repeats["block"].astype(np.uint64),
            return_index=True,
        )
        pair_records = _distinct_block_pairs(
            windows[in_later_doc], windows[first_idx[in_later_doc]]
        )
        records = np.concatenate(
            [
                windows[first_idx == np.arange(len(windows))],
                repeats[unique_idx],
                pair_records,
            ]
        )
        yield route.pack(records, assign_buckets(records["fingerprint"], route.buckets))


def _distinct_block_pairs(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Return both blocks of each distinct pair, keyed by the pair's fingerprint."""
    pair_keys = row_fingerprints(
        later["doc_id"], later["block"], earlier["doc_id"], earlier["block"]
    )
    pair_keys, unique_idx = np.unique(pair_keys, return_index=True)
    pair_records = np.concatenate([later[unique_idx], earlier[unique_idx]])
    pair_records["fingerprint"] = np.tile(pair_keys, 2)
    return pair_records


def _pair_with_first_occurrences(
    windows: np.ndarray, route: ShufflePlan
) -> pa.RecordBatch:
    """Emit at most one candidate pair per duplicate window.

    Several buckets can produce the same pair, so pairs are repartitioned by block for deduplication.
    """
    windows = windows[np.lexsort((windows["block"], windows["doc_id"]))]
    doc_id = windows["doc_id"]
    block = windows["block"]
    first_idx = min_per_key(windows["fingerprint"], np.arange(len(windows)))
    later_idx = np.flatnonzero(doc_id != doc_id[first_idx])
    columns = (
        doc_id[later_idx],
        block[later_idx],
        doc_id[first_idx[later_idx]],
        block[first_idx[later_idx]],
    )
    pairs = to_record_array(CANDIDATE_PAIR_DTYPE, *columns)[mark_group_starts(*columns)]
    return route.pack(
        pairs,
        assign_buckets(
            row_fingerprints(pairs["doc_id"], pairs["block"]), route.buckets
        ),
    )


def _deduplicate_pairs(meetings: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(
        pd.DataFrame(meetings).drop_duplicates(), preserve_index=False
    )


def _get_candidate_blocks(
    texts: DataFrame, meetings: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    """Return ``doc_id``, ``block`` and ``words`` for every block on either side of a candidate pair."""
    block_keys = meetings.select("doc_id", "block").union(
        meetings.select("reference_id", "reference_block")
    )
    blocks_by_doc = block_keys.groupBy("doc_id").agg(
        collect_set("block").alias("blocks")
    )

    def extract_blocks(rows):
        for doc_id, data, blocks in rows:
            words = data.split()
            for block in blocks:
                yield doc_id, block, b" ".join(
                    words[
                        block * block_words : (block + 1) * block_words + min_words - 1
                    ]
                )

    return map_rows(
        join_to_texts(texts, blocks_by_doc),
        extract_blocks,
        "doc_id long, block int, words binary",
    )
