"""Test piece index lookup and bit-parallel verification against a dynamic programming edit distance."""

import random

import pytest

from tests.llm.corpora import (
    to_document_bytes,
    index_by_first_column,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_rows,
)
from worktally.llm import queries
from worktally.llm.decontamination import (
    PieceIndex,
    find_benchmark_items,
    flag_contaminated,
    min_edit_distance,
    tokenize_words,
)


def reference_edit_distance(pattern: list[str], words: list[str]) -> int:
    row = [0] * (len(words) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(500):
        pattern = rng.choices("abc", k=rng.randint(1, 80))
        words = rng.choices("abcd", k=rng.randrange(100))
        assert min_edit_distance(pattern, words) == reference_edit_distance(
            pattern, words
        )


@pytest.mark.parametrize("rate", [0, 0.2, 0.5])
def test_piece_index_finds_all_matches(rate):
    rng = random.Random(1)
    items = [rng.choices(["a", "aa", "b"], k=rng.randint(1, 14)) for _ in range(25)]
    index = PieceIndex(
        [(item_id, " ".join(item).encode()) for item_id, item in enumerate(items)], rate
    )
    for _ in range(150):
        words = rng.choices(["a", "aa", "b", "c"], k=rng.randrange(30))
        distances = (
            (item_id, reference_edit_distance(item, words))
            for item_id, item in enumerate(items)
        )
        assert sorted(index.matches(words)) == [
            (n, d) for n, d in distances if d <= rate * len(items[n])
        ]


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_finds_items_within_edit_threshold_for_any_block_size(spark, block_bytes):
    item_words = make_random_text(1, 20).split()
    other_item_text = make_random_text(2, 30)

    def substitute_words(num_edits: int) -> str:
        return " ".join(
            "changed" if i % 4 == 1 and i < 4 * num_edits else word
            for i, word in enumerate(item_words)
        )

    rows = [
        (1, f"{make_random_text(3, 60_000)} {',\n'.join(item_words).upper()}"),
        (2, substitute_words(4)),
        (3, substitute_words(5)),
        (
            4,
            " ".join(
                [
                    *item_words[:5],
                    "added",
                    *item_words[5:12],
                    *item_words[13:],
                    other_item_text,
                ]
            ),
        ),
        (5, make_random_text(4, 300)),
    ]
    items = [
        (7, " ".join(item_words)),
        (7, " ".join(item_words)),
        (8, other_item_text),
        (9, None),
        (10, "?!"),
        (None, make_random_text(4, 300)),
    ]
    docs_df = make_documents_df(spark, rows)
    matches_df = find_benchmark_items(
        docs_df,
        make_benchmark_df(spark, [*items, (11, make_random_text(5, 40))]),
        block_bytes=block_bytes,
    )
    assert sorted(matches_df.collect()) == [(1, 7, 0), (2, 7, 4), (4, 7, 2), (4, 8, 0)]
    assert index_by_first_column(flag_contaminated(docs_df, matches_df)) == {
        1: (True, 1, 7, 0),
        2: (True, 1, 7, 4),
        3: (False, 0, None, None),
        4: (True, 2, 8, 0),
        5: (False, 0, None, None),
    }


def test_returns_one_row_per_edge_case_document(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    matches_df = find_benchmark_items(
        docs_df, make_benchmark_df(spark, [(0, make_random_text(1, 80))])
    )
    flags = index_by_first_column(flag_contaminated(docs_df, matches_df))
    assert flags.keys() == to_document_bytes(make_edge_case_rows()).keys()
    assert {doc_id for doc_id, row in flags.items() if row[0]} == {
        7,
        8,
        -(2**63),
        2**63 - 1,
    }


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert (
        find_benchmark_items(
            make_documents_df(spark, []), make_benchmark_df(spark, [(0, "a b c")])
        ).collect()
        == []
    )
    assert (
        find_benchmark_items(
            make_documents_df(spark, make_edge_case_rows()),
            make_benchmark_df(spark, []),
        ).collect()
        == []
    )
    assert (
        find_benchmark_items(
            make_documents_df(spark, make_edge_case_rows()),
            make_benchmark_df(spark, [(0, "")]),
        ).collect()
        == []
    )


def test_job_flags_sample_documents_containing_benchmark_items(spark, sample):
    def normalize_and_pad(text: str) -> str:
        return f" {' '.join(tokenize_words(text.encode()))} "

    items = [
        normalize_and_pad(text) for (text,) in read_rows(sample, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize_and_pad(text)
        for doc_id, text in read_rows(sample, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.contaminated_documents(spark, sample)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
