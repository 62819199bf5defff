"""Document quality scoring with a byte-level convolutional network.

The model is trained on a bounded sample of labelled documents, and its few thousand weights are shipped to the tasks
that score every byte of every document. Scoring requires no shuffle and uses only the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from worktally.llm.batches import batch_by_size, map_rows
from worktally.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunks_of
from worktally.llm.corpus import (
    configure_text_session,
    settle,
    encode_utf8,
    encode_documents,
)

# Minimum score for a text to be classified as high quality.
QUALITY_THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample uses at most ``max_documents * max_chunks * 256`` bytes (34 MB by default).

    Attributes:
        max_documents: Maximum number of labelled documents to train on, sampled by a seeded hash of their ids.
        max_chunks: Maximum number of chunks sampled per document, evenly spaced across its text.
        steps: Number of gradient steps.
        batch_documents: Number of documents per label in each batch.
        batch_chunks: Maximum number of chunks per document in each batch.
        learning_rate: Initial learning rate, which decays linearly to zero.
        weight_decay: Weight decay coefficient.
        seed: Random seed for sampling, weight initialization and batching, so the same inputs give the same model.
    """

    max_documents: int = 4096
    max_chunks: int = 32
    steps: int = 500
    batch_documents: int = 16
    batch_chunks: int = 6
    learning_rate: float = 0.02
    weight_decay: float = 0.01
    seed: int = 0


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train a binary classifier on the documents whose ``quality`` label is 0 or 1.

    Other label values, labels with no matching document and documents with conflicting labels are ignored. If no
    labels remain, the model scores every document 0.5.
    """
    texts = encode_documents(documents)
    valid_labels = labels.filter(col("quality").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(
        avg(col("quality").cast("int")).alias("label")
    ).filter(col("label").isin(0, 1))
    valid_labels = valid_labels.join(texts, "doc_id", "left_semi")
    sampled_labels = settle(
        valid_labels.orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id").limit(
            config.max_documents
        )
    )

    def sample_chunks(rows):
        for doc_id, data, label in rows:
            chunks = chunks_of(data)
            indices = (
                np.linspace(0, len(chunks) - 1, min(len(chunks), config.max_chunks))
                .round()
                .astype(int)
            )
            yield doc_id, label, chunks[indices].tobytes()

    sample = map_rows(
        texts.join(broadcast(sampled_labels), "doc_id"),
        sample_chunks,
        "doc_id long, label double, chunks binary",
    )
    sample = sorted(sample.collect())
    doc_chunks = [
        np.frombuffer(row.chunks, np.int16).reshape(-1, CHUNK_BYTES) for row in sample
    ]
    return _train_with_adam(doc_chunks, np.array([row.label for row in sample]), config)


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` in [0, 1] and ``predicted`` label (1 if score >= 0.5, else 0).

    Null texts, null or duplicate ids and extra columns are handled as described in :mod:`worktally.llm.corpus`. An
    empty text is scored as one padding chunk, and a long text over all of its chunks. Empty input produces empty output.
    """

    def score_rows(rows):
        for batch in batch_by_size(rows, lambda row: CHUNK_BYTES + len(row[1])):
            scores = model.probabilities([chunks_of(data) for _, data in batch])
            yield from zip((doc_id for doc_id, _ in batch), scores.tolist())

    scores = map_rows(
        encode_documents(documents), score_rows, "doc_id long, score double"
    )
    return scores.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(df: DataFrame, model: ByteNetwork) -> DataFrame:
    """Keep the rows whose ``text`` :func:`score_quality` would classify as 1, with all columns and without a shuffle.

    Each row is scored independently, regardless of its id. Null text is treated as empty. Empty input produces empty
    output.
    """
    configure_text_session(df.sparkSession)

    @arrow_udf("boolean")
    def is_high_quality(texts: pa.Array) -> pa.Array:
        batches = batch_by_size(map(chunks_of, texts.to_pylist()), np.size)
        return pa.array(
            [
                score >= QUALITY_THRESHOLD
                for batch in batches
                for score in model.probabilities(batch)
            ],
            pa.bool_(),
        )

    return df.filter(is_high_quality(encode_utf8("text")))


def _train_with_adam(
    doc_chunks: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> ByteNetwork:
    """Train with Adam (Kingma and Ba, 2015) on class-balanced batches, reweighted to the true class frequencies."""
    rng = np.random.default_rng(config.seed)
    model = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    sample_weights = np.repeat(
        [len(indices) / len(labels) for indices in class_indices],
        config.batch_documents,
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, config.steps + 1 if class_indices else 0):
        batch_indices = np.concatenate(
            [rng.choice(indices, config.batch_documents) for indices in class_indices]
        )
        batch = [
            rng.permutation(doc_chunks[i])[: rng.integers(1, config.batch_chunks + 1)]
            for i in batch_indices
        ]
        grads = model.gradient(
            batch, labels[batch_indices], sample_weights / config.batch_documents
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + config.weight_decay * weights)
    return model
