"""From raw documents to a training mix: quality, repeated lines, near duplicates, benchmark leaks and source weights.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing the ``labels`` and
``benchmark`` tables. Its output is written to Parquet and read back by the next stage.

Every stage drops rows with a null ``doc_id`` and columns not listed in ``COLUMNS``. Rows are deduplicated by id,
keeping the one with the greatest text, source, language and length, in that order. Null text is treated as empty but
remains null in the output, other nulls pass through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, explode, length

from worktally.llm.corpus import join_to_texts, deduplicate_by_key, read_table, settle
from worktally.llm.decontamination import drop_contaminated
from worktally.llm.line_dedup import find_repeated_lines, remove_line_spans
from worktally.llm.quality import drop_low_quality
from worktally.llm.queries import fit_without_held_out, mix_with_cyclic_weights
from worktally.llm.simhash import near_duplicate_groups
from worktally.operators.columns import with_expensive_column
from worktally.scratch import new_scratch_folder, staging_scope
from worktally.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no usable labels, none are rejected."""
    return drop_low_quality(
        _deduplicate_documents(docs),
        fit_without_held_out(docs, read_table(spark, sf_dir, "labels")),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove multi-line passages seen earlier in the corpus, and drop documents left blank as a result."""
    docs = join_to_texts(
        _deduplicate_documents(docs), find_repeated_lines(docs), "left"
    )
    docs = with_expensive_column(docs, "rest", remove_line_spans("text", "spans"))
    docs = docs.filter(col("rest").isNull() | col("rest").rlike(r"\S"))
    updated_columns = {
        "text": coalesce("rest", "text"),
        "n_chars": coalesce(length("rest"), "n_chars"),
    }
    return docs.withColumns(updated_columns).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2, and keep the smallest id per cluster."""
    clusters_df = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    duplicate_ids_df = clusters_df.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return join_to_texts(
        _deduplicate_documents(docs), settle(duplicate_ids_df), "left_anti"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        _deduplicate_documents(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``. Documents with no words are never sampled."""
    _, _, sampled_df = mix_with_cyclic_weights(docs)
    epochs_df = settle(
        sampled_df.groupBy("doc_id").agg(collect_list("epoch").alias("epochs"))
    )
    return join_to_texts(_deduplicate_documents(docs), epochs_df).select(
        *COLUMNS, explode("epochs").alias("epoch")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, deleting each stage's staging tables once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        output_path = new_scratch_folder(spark)
        with staging_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        docs, "doc_id", ["text", "source", "lang", "n_chars"]
    ).select(COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args()
    with build_session() as session, staging_scope():
        run(session, options.corpus).write.parquet(options.output)
