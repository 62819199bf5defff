"""Test that row-level filters agree with their corresponding operators, preserve all columns and avoid shuffles."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from tests.llm.corpora import (
    index_by_first_column,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)
from worktally.llm.byte_network import ByteNetwork
from worktally.llm.corpus import deduplicate_by_key, read_table
from worktally.llm.decontamination import drop_contaminated, find_benchmark_items
from worktally.llm.line_dedup import (
    find_repeated_lines,
    remove_line_spans,
    remove_repeated_lines,
)
from worktally.llm.quality import drop_low_quality, fit_quality_model, score_quality

BENCHMARK_SCHEMA = "item_id long, text string"


def assert_filters_without_shuffle(input_df, filtered_df, rejected_df) -> None:
    assert rejected_df.count() and filtered_df.columns == input_df.columns
    assert sorted(filtered_df.collect()) == sorted(
        input_df.join(rejected_df, "doc_id", "left_anti").collect()
    )
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_drop_low_quality_matches_classifier_predictions(spark, sample):
    docs_df = with_clashing_columns(read_table(spark, sample, "documents"))
    model = fit_quality_model(docs_df, read_table(spark, sample, "labels"))
    assert_filters_without_shuffle(
        docs_df,
        drop_low_quality(docs_df, model),
        score_quality(docs_df, model).filter("predicted = 0"),
    )


def test_drop_contaminated_removes_rows_with_benchmark_matches(spark, sample):
    docs_df = with_clashing_columns(read_table(spark, sample, "documents"))
    benchmark_df = read_table(spark, sample, "benchmark")
    assert_filters_without_shuffle(
        docs_df,
        drop_contaminated(docs_df, benchmark_df),
        find_benchmark_items(docs_df, benchmark_df),
    )


def test_drop_contaminated_checks_every_benchmark_block(spark):
    benchmark_df = spark.createDataFrame(
        [(seed, make_random_text(seed, 20)) for seed in range(3)], BENCHMARK_SCHEMA
    )
    docs_df = make_documents_df(
        spark, [(seed, make_random_text(seed, 40)) for seed in range(5)]
    )
    assert sorted(
        row.doc_id
        for row in drop_contaminated(docs_df, benchmark_df, block_bytes=1).collect()
    ) == [3, 4]


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_rows(), (12, "long " * 300_000)], []], ids=["odd", "none"]
)
def test_filters_preserve_unflagged_edge_case_rows(spark, rows):
    high_quality_df = drop_low_quality(
        make_documents_df(spark, rows), ByteNetwork.untrained(np.random.default_rng(0))
    )
    clean_df = drop_contaminated(
        high_quality_df,
        spark.createDataFrame(
            [(1, make_random_text(99, 20)), (2, None), (None, "a")], BENCHMARK_SCHEMA
        ),
    )
    assert sorted(
        map(tuple, clean_df.select("doc_id", "text").collect()), key=repr
    ) == sorted(rows, key=repr)


def test_lower_ranked_duplicate_does_not_replace_dropped_document(spark, tmp_path):
    leaked_text = f"z {make_random_text(1, 20)}"
    spark.createDataFrame([(0, leaked_text)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = make_documents_df(spark, [(1, leaked_text), (1, "a"), (2, "a")])
    docs_df = docs_df.withColumns(
        {"lang": lit("en"), "source": lit("web"), "n_chars": length("text")}
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_benchmark_leaks(
            spark, docs_df, str(tmp_path)
        ).collect()
    ] == [2]


def test_remove_line_spans_matches_remove_repeated_lines(spark):
    docs_df = deduplicate_by_key(
        make_documents_df(spark, make_edge_case_rows()), "doc_id", ["text"]
    )
    with_spans_df = docs_df.join(find_repeated_lines(docs_df), "doc_id", "left")
    expected_df = remove_repeated_lines(docs_df).select(
        "doc_id", when(col("n_removed") > 0, col("text"))
    )
    assert index_by_first_column(
        with_spans_df.select("doc_id", remove_line_spans("text", "spans"))
    ) == index_by_first_column(expected_df)
