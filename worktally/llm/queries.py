"""Jobs that run each operator with its production settings on the tables in a corpus folder.

The folder contains ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations`` as Parquet.
For operators with large output, the job returns sizes and digests instead.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from worktally.llm import chat, mixing, warc
from worktally.llm.byte_network import ByteNetwork
from worktally.llm.chat_template import TokenCosts
from worktally.llm.corpus import total_span_length, read_table
from worktally.llm.decontamination import find_benchmark_items, flag_contaminated
from worktally.llm.line_dedup import remove_repeated_lines
from worktally.llm.quality import fit_quality_model, score_quality
from worktally.llm.search import is_valid_vector, top_inner_products
from worktally.llm.simhash import near_duplicate_groups
from worktally.llm.substring_dedup import remove_copied_passages
from worktally.llm.suffix_dedup import remove_repeated_bytes
from worktally.operators.keyed import null_safe_skew_join
from worktally.operators.ordered import with_running_aggregates
from worktally.scratch import new_scratch_folder

MAX_PASSES = 3
RANK_FILE = "byte_bpe_50k.tiktoken"

# Pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# DuckDB reference queries for two of the jobs. They favour clarity over scalability and are only run by tests.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(max(html), '') AS payload FROM pages WHERE page_id IS NOT NULL GROUP BY ALL),
stored AS (
    SELECT *,
           CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END other
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN other IS NULL THEN 'response' ELSE 'revisit' END AS record_type, other AS refers_to
FROM stored
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def deduplicate_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier; return per-document counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return per-document word counts and a digest of the rest."""
    return remove_copied_passages(
        read_table(spark, folder, "documents"), min_words=50
    ).select(
        "doc_id",
        "n_words",
        total_span_length().alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the held-out third."""
    documents = read_table(spark, folder, "documents")
    scores = score_quality(
        documents, fit_without_held_out(documents, read_table(spark, folder, "labels"))
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the multi-line passages that occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to scratch WARC archives, deduplicating large payloads, and read back each record's metadata."""
    archive_dir = new_scratch_folder(spark)
    warc.write_archives(
        read_table(spark, folder, "pages"),
        archive_dir,
        UNKNOWN_CAPTURE_TIME,
        min_revisit_bytes=1000,
    )
    return warc.read_archives(spark, archive_dir).select(
        warc.extract_page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id(col("refers_to")).alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, after quantising to steps of 1/256."""
    embeddings = read_table(spark, folder, "embeddings").filter(
        is_valid_vector(col("embedding"))
    )
    quantised = transform(
        "embedding", lambda component: floor(256 * component.cast("double"))
    )
    vectors = embeddings.select("vec_id", quantised.alias("vector"))
    return top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5, skip_own=True
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format the conversations as training text with loss masks and token counts."""
    return format_text_turns(read_table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash over 3-word shingles and cluster documents linked by Hamming distance <= 2."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited."""
    documents = read_table(spark, folder, "documents")
    return flag_contaminated(
        documents,
        find_benchmark_items(documents, read_table(spark, folder, "benchmark")),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    doc_sizes, targets, samples = mix_with_cyclic_weights(
        read_table(spark, folder, "documents")
    )
    sampled_sizes = samples.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    documents = doc_sizes.select(
        "doc_id", "size", col("sources")[0].alias("source")
    ).join(sampled_sizes, "doc_id", "left")
    return null_safe_skew_join(documents, targets, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
    )


def is_held_out() -> Column:
    """Return a predicate that selects the third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_without_held_out(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit the quality model on the labels that are not held out."""
    return fit_quality_model(documents, labels.filter(~is_held_out()))


def format_text_turns(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format turns with a plain ``text`` column, using the vocabulary in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    token_costs = TokenCosts(chat.load_bpe_token_counter(turns.sparkSession, rank_file))
    parts = chat.text_parts(col("text")).alias("parts")
    return chat.format_conversations(
        turns.select("conv_id", "turn", "role", parts), token_costs
    )


def mix_with_cyclic_weights(
    documents: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document sizes, source targets and samples for a mix with the same word count as the input.

    Sources are sorted in code-point order, nulls last, and assigned weights 1, 2, 3, 1, 2, 3 and so on.
    """
    doc_sizes = mixing.measure_documents(documents, array("source"))
    sources = mixing.compute_source_sizes(doc_sizes).withColumn(
        "unnamed", col("source").isNull()
    )
    sources = with_running_aggregates(
        sources, [], ["unnamed", "source"], sums={"place": lit(1)}
    )
    sources = sources.select(
        "source", "source_size", (col("place") % 3 + 1).alias("weight")
    )
    targets = mixing.compute_capped_targets(
        sources, doc_sizes.select(F.sum("size")).first()[0] or 0, MAX_PASSES
    )
    return doc_sizes, targets, mixing.mix_sources(doc_sizes, targets, MAX_PASSES)
