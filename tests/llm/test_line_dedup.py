"""Test that chunking is shift-resistant and deduplication removes exactly the byte-identical repeats of passages."""

import pytest

from tests.llm.corpora import (
    to_document_bytes,
    index_by_first_column,
    make_documents_df,
    make_random_lines,
    make_edge_case_rows,
    read_rows,
)
from worktally.llm import queries
from worktally.llm.line_dedup import line_chunks, remove_repeated_lines


def chunk_texts(lines: list[str], min_lines: int = 2) -> list[bytes]:
    data = "\n".join(lines).encode()
    return [data[start:end] for start, end in line_chunks(data, min_lines, 2)]


def brute_force(rows, min_lines: int = 2) -> dict:
    first_occurrence_ends, result = {}, {}
    for doc_id, data in to_document_bytes(rows).items():
        lines, removed_indices = data.split(b"\n") if data else [], set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for first, last in zip(nonblank_indices, nonblank_indices[min_lines - 1 :]):
            if first_occurrence_ends.setdefault(
                tuple(lines[first : last + 1]), (doc_id, last)
            ) < (doc_id, first):
                removed_indices.update(range(first, last + 1))
        deduplicated = b"\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result[doc_id] = len(lines), len(removed_indices), deduplicated.decode()
    return result


@pytest.mark.parametrize("min_lines", [2, 3, 5])
def test_chunks_cover_text_and_respect_min_lines(min_lines):
    lines = make_random_lines(1, 300)
    chunks = chunk_texts(lines, min_lines)
    assert b"\n".join(chunks).decode() == "\n".join(lines)
    assert min(chunk.count(b"\n") + 1 for chunk in chunks) >= min_lines
    assert len(chunks) == pytest.approx(300 / (2 * min_lines - 1), rel=0.25)


@pytest.mark.parametrize("inserted", [1, 2, 3, 7])
def test_prepending_lines_changes_only_leading_chunks(inserted):
    original = chunk_texts(make_random_lines(1, 60))
    assert (
        chunk_texts(make_random_lines(2, inserted) + make_random_lines(1, 60))[
            2 - len(original) :
        ]
        == original[2:]
    )


@pytest.mark.parametrize("min_lines", [2, 3, 5])
def test_splits_consecutive_identical_lines_into_bounded_chunks(min_lines):
    chunks = chunk_texts(["x"] * 181, min_lines)
    sizes = [chunk.count(b"\n") + 1 for chunk in chunks]
    assert sum(sizes) == 181 and min_lines <= min(sizes) and max(sizes) < 2 * min_lines


@pytest.mark.parametrize("min_lines", [2, 3])
def test_collapses_long_runs_of_identical_lines_to_min_lines(spark, min_lines):
    rows = [
        (1, "x\n" * 5000),
        (2, "head\n" + "y\n" * 181 + "tail"),
        (3, "z\n" * (2 * min_lines - 1)),
    ]
    assert index_by_first_column(
        remove_repeated_lines(make_documents_df(spark, rows), min_lines).select(
            "doc_id", "text"
        )
    ) == {
        1: ("x\n" * min_lines,),
        2: ("head\n" + "y\n" * min_lines + "tail",),
        3: ("z\n" * (2 * min_lines - 1),),
    }


def test_keeps_first_occurrence_and_single_line_duplicates(spark):
    rows = [
        (3, "a\nb"),
        (1, "a\nb\n"),
        (2, "\na\nb\n \n"),
        (4, "a\nc"),
        (5, "a"),
        (6, "a"),
        (7, "a\nB"),
    ]
    assert index_by_first_column(
        remove_repeated_lines(make_documents_df(spark, rows))
    ) == {
        1: (3, 0, [], "a\nb\n"),
        2: (5, 2, [(1, 5)], "\n \n"),
        3: (2, 2, [(0, 3)], ""),
        4: (2, 0, [], "a\nc"),
        5: (1, 0, [], "a"),
        6: (1, 0, [], "a"),
        7: (2, 0, [], "a\nB"),
    }


def test_removes_shifted_duplicates_and_keeps_unique_lines_despite_hash_collisions(
    spark,
):
    passage = make_random_lines(1, 40)
    unique_lines = {
        doc_id: make_random_lines(10 + doc_id, 2 + doc_id % 7) for doc_id in range(60)
    }
    rows = [
        (doc_id, "\n".join([*lines[1:], *passage, lines[0]]))
        for doc_id, lines in unique_lines.items()
    ]
    result = index_by_first_column(
        remove_repeated_lines(make_documents_df(spark, rows), hash_bits=2).drop("spans")
    )
    assert result == brute_force(rows)
    assert result[0][1] == 0 and all(result[doc_id][1] == 40 for doc_id in range(1, 60))
    assert all(
        set(unique_lines[doc_id]) <= set(text.split("\n"))
        for doc_id, (_, _, text) in result.items()
    )


@pytest.mark.parametrize(("min_lines", "window_lines"), [(2, 2), (3, 1)])
def test_fully_removes_short_duplicate_passages_embedded_in_unique_text(
    spark, min_lines, window_lines
):
    passages = [make_random_lines(seed, 2 + seed % 7) for seed in range(70)]
    rows, expected = [], {}
    for doc_id, passage in enumerate(passages * 2):
        prefix = make_random_lines(100 + doc_id, doc_id % 4)
        suffix = make_random_lines(300 + doc_id, 1 + doc_id % 3)
        lines = [*prefix, *passage, *suffix]
        expected_lines = (
            [*prefix, *suffix]
            if doc_id >= len(passages) and len(passage) >= min_lines
            else lines
        )
        rows.append((doc_id, "\n".join(lines)))
        expected[doc_id] = (
            len(lines),
            len(lines) - len(expected_lines),
            "\n".join(expected_lines),
        )
    result = index_by_first_column(
        remove_repeated_lines(
            make_documents_df(spark, rows), min_lines, window_lines
        ).drop("spans")
    )
    assert result == expected == brute_force(rows, min_lines)


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows(),
        [],
        [(1, "\n".join(make_random_lines(1, 3000) * 2)), (2, "x\n" * 5000)],
    ],
    ids=["odd", "none", "long"],
)
def test_edge_cases_match_brute_force(spark, rows):
    assert index_by_first_column(
        remove_repeated_lines(make_documents_df(spark, rows)).drop("spans")
    ) == brute_force(rows)


def test_job_matches_brute_force_on_sample(spark, sample):
    expected = brute_force(read_rows(sample, "documents", "doc_id", "text"))
    assert any(num_removed for _, num_removed, _ in expected.values())
    assert (
        index_by_first_column(queries.deduplicate_lines(spark, sample).drop("spans"))
        == expected
    )
