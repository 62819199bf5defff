"""Tests that prefix-doubling deduplication removes the same bytes as a brute-force lookup of earlier substrings."""

import hashlib
import random

import pytest

from tests.llm.corpora import (
    to_document_bytes,
    index_by_first_column,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_rows,
    find_contiguous_ranges,
)
from worktally.llm import queries
from worktally.llm.corpus import encode_documents
from worktally.llm.suffix_dedup import remove_repeated_bytes, suffix_ranks
from worktally.llm.winnowing import CHUNK_BYTES, find_candidate_regions


def brute_force(rows, width: int) -> dict:
    seen, result = set(), {}
    for doc_id, data in to_document_bytes(rows).items():
        removed_positions = set()
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_positions.update(range(start, start + width))
            seen.add(data[start : start + width])
        result[doc_id] = (
            len(data),
            find_contiguous_ranges(removed_positions),
            bytes(
                byte for pos, byte in enumerate(data) if pos not in removed_positions
            ),
        )
    return result


def test_min_bytes_is_exact_and_matches_do_not_span_documents(spark):
    rows = [
        (1, "abcde"),
        (2, "fgh"),
        (3, "xabcdy"),
        (4, "abc"),
        (5, "defg"),
        (6, "zzzzzz"),
        (7, "abcd-bcde"),
    ]
    assert index_by_first_column(
        remove_repeated_bytes(
            make_documents_df(spark, rows), min_bytes=4, first_width=1
        )
    ) == {
        1: (5, [], b"abcde"),
        2: (3, [], b"fgh"),
        3: (6, [(1, 5)], b"xy"),
        4: (3, [], b"abc"),
        5: (4, [], b"defg"),
        6: (6, [(1, 6)], b"z"),
        7: (9, [(0, 4), (5, 9)], b"-"),
    }


@pytest.mark.parametrize(("width", "first_width"), [(1, 1), (11, 2), (20, 9)])
def test_random_texts_with_two_letter_alphabet_match_brute_force(
    spark, width, first_width
):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("aab", k=rng.randrange(700))))
        for doc_id in rng.sample(range(-99, 99), 30)
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), width, first_width
    )
    assert index_by_first_column(result_df) == brute_force(rows, width)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [], [(1, None)], [(1, make_random_text(1, 90))]],
    ids=["odd", "none", "null", "one"],
)
def test_edge_case_inputs_match_brute_force(spark, rows):
    assert index_by_first_column(
        remove_repeated_bytes(make_documents_df(spark, rows))
    ) == brute_force(rows, 100)


def test_finds_duplicates_across_chunk_boundaries(spark):
    long_text = make_random_text(5, 90_000)
    assert len(long_text.encode()) > 4 * CHUNK_BYTES
    rows = [
        (1, long_text),
        (2, f"other {long_text[:300_000]}!{long_text[300_000:]}"),
        (3, "-" * (CHUNK_BYTES + 150)),
    ]
    assert index_by_first_column(
        remove_repeated_bytes(make_documents_df(spark, rows))
    ) == brute_force(rows, 100)


def test_suffix_ranks_point_to_earliest_equal_prefix_and_are_run_length_encoded(spark):
    passage = make_random_text(6, 400).encode()
    regions_df = spark.createDataFrame(
        [(1, 0, passage), (2, 7, b"#" + passage)],
        "doc_id long, start long, data binary",
    )
    rank_runs = suffix_ranks(regions_df, 100, 25).collect()
    ranks = {
        (run.doc_id, run.position - run.origin + n): run.rank + n
        for run in rank_runs
        for n in range(run.length)
    }
    starts = range(len(passage) - 99)
    assert ranks == {(1, start): start for start in starts} | {
        (2, start + 8): start for start in starts
    }
    assert len(rank_runs) < len(ranks) / 100


def test_candidate_regions_tightly_bound_duplicate_passages(spark):
    passage = make_random_text(7, 40)
    rows = [
        (
            doc_id,
            f"{make_random_text(10 + doc_id, 2000)} {passage} {make_random_text(20 + doc_id, 2000)}",
        )
        for doc_id in range(4)
    ]
    regions = find_candidate_regions(
        encode_documents(make_documents_df(spark, rows)), 100
    ).collect()
    assert sorted(region.doc_id for region in regions) == [0, 1, 2, 3]
    assert all(
        passage.encode() in region.data
        and len(region.data) < len(passage.encode()) + 100
        for region in regions
    )


def test_deduplicate_substrings_matches_brute_force_on_sample_data(spark, tiny):
    expected = brute_force(read_rows(tiny, "documents", "doc_id", "text"), 100)
    assert index_by_first_column(queries.deduplicate_substrings(spark, tiny)) == {
        doc_id: (
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (size, spans, deduped_bytes) in expected.items()
    }
