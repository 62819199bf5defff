"""Tests that each stage consumes the previous stage's output and injected defects never reach the final mix."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    to_document_bytes,
    make_random_lines,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LEAKED_TEXT = make_random_text(77, 25)


def make_garbled_text(seed: int) -> str:
    """Return deliberately garbled text to use as a low-quality document."""
    return make_random_text(seed, 60).upper().replace(" ", "### ")


def write_corpus(spark, path, texts, labels) -> str:
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in texts
    ]
    with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(
        [(0, LEAKED_TEXT)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    texts = {
        doc_id: "\n".join(make_random_lines(doc_id, 30)) for doc_id in range(1, 20)
    }
    texts |= {doc_id: make_garbled_text(doc_id) for doc_id in range(20, 30)}
    texts |= {
        30: texts[1],
        31: "\n".join([*make_random_lines(31, 5), texts[2]]),
        34: f"{make_random_text(34, 50)} {LEAKED_TEXT}",
    }
    texts |= {32: make_random_text(32, 9000), 33: f"{make_random_text(32, 9000)} more"}
    data_dir = write_corpus(
        spark,
        tmp_path,
        texts.items(),
        [(doc_id, int(doc_id < 20)) for doc_id in range(1, 28)],
    )

    docs_df, expected_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), set(
        texts
    )
    for (name, run_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(20, 30), [30], [33], [34], []], strict=True
    ):
        run_stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df, expected_ids = spark.read.parquet(
            f"{data_dir}/{name}"
        ), expected_ids - set(dropped_ids)
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            expected_ids
        ), name
        assert docs_df.columns == corpus_pipeline.COLUMNS + ["epoch"] * (
            name == "mixing"
        )

    mixed_rows = docs_df.collect()
    assert {row.doc_id for row in mixed_rows if row.text != texts[row.doc_id]} == {31}
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(mixed_rows)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality", set()),
        ("line_dedup", {9, 10}),
        ("near_dedup", {2, 3, 10, 11}),
        ("decontamination", set()),
        ("mixing", {1, 2, 3}),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, dropped):
    rows = [row for row in make_edge_case_rows() if row[0] != 2**63 - 1]
    data_dir = write_corpus(spark, tmp_path, rows, [(None, 1), (1, None)])
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert sorted(row.doc_id for row in result_df.collect()) == sorted(
        to_document_bytes(rows).keys() - dropped
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
