"""Tests that relative Lempel-Ziv deduplication removes the same words as a brute-force lookup of earlier n-grams."""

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
from worktally.llm.substring_dedup import ReferenceBlock, remove_copied_passages


def word_ngrams(words: list, width: int) -> list[bytes]:
    return [
        b" ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
    ]


def find_covered_positions(seen_ngrams: set, words: list, width: int) -> set[int]:
    return {
        start + n
        for start, ngram in enumerate(word_ngrams(words, width))
        if ngram in seen_ngrams
        for n in range(width)
    }


def brute_force(rows, width: int) -> dict:
    seen, result = set(), {}
    for doc_id, data in to_document_bytes(rows).items():
        words = data.split()
        removed_positions = find_covered_positions(seen, words, width)
        seen.update(word_ngrams(words, width))
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id] = (
            len(words),
            find_contiguous_ranges(removed_positions),
            deduped_text.decode(),
        )
    return result


def test_finds_match_spanning_greedy_factor_boundary():
    reference = ReferenceBlock(b"a b c . b c d e".split())
    words = b"a b c d e".split()
    assert list(reference.factors(reference.spell(words), 0, 5)) == [(0, 3), (3, 5)]
    assert list(reference.duplicate_spans(words, 4)) == [(1, 5)]


def test_duplicate_spans_cover_exactly_the_shared_ngrams():
    rng = random.Random(0)
    for _ in range(2000):
        width = rng.randint(1, 7)
        block, words = (
            rng.choices([b"a", b"a", b"b", extra], k=rng.randint(1, 40))
            for extra in (b"c", b"d")
        )
        covered_positions = {
            pos
            for span in ReferenceBlock(block).duplicate_spans(words, width)
            for pos in range(*span)
        }
        assert covered_positions == find_covered_positions(
            set(word_ngrams(block, width)), words, width
        )


def test_matches_only_against_original_text_of_earlier_documents(spark):
    rows = [(1, "a b c a b c"), (2, "x a\tb\n c d e"), (3, "c d e"), (4, "A b c")]
    assert index_by_first_column(
        remove_copied_passages(make_documents_df(spark, rows), min_words=3)
    ) == {
        1: (6, [], "a b c a b c"),
        2: (6, [(1, 4)], "x d e"),
        3: (3, [(0, 3)], ""),
        4: (3, [], "A b c"),
    }


@pytest.mark.parametrize(("width", "block_words"), [(1, 3), (9, 4), (12, 512)])
def test_random_texts_with_two_word_vocabulary_match_brute_force(
    spark, width, block_words
):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in rng.sample(range(-99, 99), 40)
    ]
    result_df = remove_copied_passages(
        make_documents_df(spark, rows), width, block_words
    )
    assert index_by_first_column(result_df) == brute_force(rows, width)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [], [(1, None)]], ids=["odd", "none", "null"]
)
def test_edge_case_inputs_match_brute_force(spark, rows):
    assert index_by_first_column(
        remove_copied_passages(make_documents_df(spark, rows))
    ) == brute_force(rows, 50)


def test_long_texts_and_frequent_passage_match_brute_force(spark):
    long_text = make_random_text(5, 60_000)
    passage = make_random_text(6, 55)
    rows = [(0, long_text), (1, f"{long_text[200_000:]} {passage} {long_text[:1000]}")]
    rows += [
        (doc_id, f"{make_random_text(doc_id, 9)} {passage}")
        for doc_id in range(10, 400)
    ]
    assert index_by_first_column(
        remove_copied_passages(make_documents_df(spark, rows))
    ) == brute_force(rows, 50)


def test_deduplicate_passages_matches_brute_force_on_sample_data(spark, sample):
    expected = brute_force(read_rows(sample, "documents", "doc_id", "text"), 50)
    assert index_by_first_column(queries.deduplicate_passages(spark, sample)) == {
        doc_id: (
            size,
            sum(end - start for start, end in spans),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, (size, spans, deduped_text) in expected.items()
    }
