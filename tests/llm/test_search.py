"""Tests that tiled top-k inner product search matches brute force for any tiling configuration."""

import math
import random

import duckdb
import pytest

from tests.llm.corpora import with_clashing_columns
from worktally.llm import queries
from worktally.llm.search import TilingConfig, top_inner_products

SMALL_TILING = TilingConfig(task_rows=12, tile_queries=5, tile_candidates=4, fan_in=2)


def make_vectors_df(spark, rows, element_type: str = "long"):
    return with_clashing_columns(
        spark.createDataFrame(rows, f"vec_id long, vector array<{element_type}>")
    )


def brute_force(query_rows, candidate_rows, k: int, skip_own: bool) -> list[tuple]:
    result = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in candidate_rows
            if vec_id != query_id or not skip_own
        ]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(result)


@pytest.mark.parametrize(
    ("k", "skip_own", "tiling"),
    [(5, True, SMALL_TILING), (200, False, SMALL_TILING), (3, True, TilingConfig())],
)
def test_top_k_with_tied_scores_matches_brute_force(spark, k, skip_own, tiling):
    rng = random.Random(k)
    rows = [
        (vec_id, rng.choices([-1, 0, 1], k=3))
        for vec_id in rng.sample(range(-200, 200), 90)
    ]
    result_df = top_inner_products(
        make_vectors_df(spark, rows[:30]),
        make_vectors_df(spark, rows),
        k,
        skip_own,
        tiling,
    )
    assert sorted(result_df.collect()) == brute_force(rows[:30], rows, k, skip_own)


def test_integer_scores_are_exact_beyond_double_precision_and_clamped_to_int64(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**62, 0]), (4, [-(2**62), 0])]
    assert sorted(
        top_inner_products(
            make_vectors_df(spark, rows[:1]), make_vectors_df(spark, rows), 4
        ).collect()
    ) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, 2**62 + 2),
        (1, 3, 1, 2**62 + 1),
        (1, 4, 4, -(2**63)),
    ]


def test_invalid_vectors_are_dropped_and_short_vectors_are_padded(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [0.0, -1.0] + [1.0] * 5000)]
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (1, [1.0, 2.0]),
        (2, [0.0]),
    ]
    df = make_vectors_df(spark, valid_rows + invalid_rows, "float")
    assert sorted(
        top_inner_products(df, df, 9, skip_own=True).collect()
    ) == brute_force(valid_rows, valid_rows, 9, True)


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert (
            top_inner_products(queries_df, candidates_df, 5, skip_own=True).collect()
            == []
        )


def test_nearest_vectors_floors_components_and_accepts_any_finite_value(spark, output):
    rows = [
        (0, [1 / 256, -0.001]),
        (1, [1e30, 0.0]),
        (2, [0.5, 0.25]),
        (3, [math.inf, 0.0]),
        (50, None),
    ]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{output}/embeddings.parquet"
    )
    assert sorted(queries.nearest_vectors(spark, output).collect()) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, 128 - 64),
    ]


def test_nearest_vectors_matches_reference_sql_on_sample_data(spark, sample):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS SELECT * FROM '{sample}/embeddings.parquet'"
    )
    expected = connection.execute(queries.NEAREST_VECTORS_SQL).fetchall()
    assert expected and sorted(
        queries.nearest_vectors(spark, sample).collect()
    ) == sorted(expected)
