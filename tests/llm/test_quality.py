"""Tests for the byte-level quality classifier: gradients, full-text coverage and held-out accuracy."""

import zlib

import numpy as np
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
from worktally.llm.byte_network import CHUNK_BYTES, FILTER_BYTES, ByteNetwork, chunks_of
from worktally.llm.quality import TrainingConfig, fit_quality_model, score_quality

FAST_TRAINING_CONFIG = TrainingConfig(steps=60)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def random_network() -> ByteNetwork:
    rng = np.random.default_rng(1)
    return ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(rng))
    )


@pytest.mark.parametrize(
    "size", [FILTER_BYTES, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES - 3, 1000]
)
def test_chunks_cover_every_sliding_window(size):
    data = np.random.default_rng(size).bytes(size)

    def get_windows(symbols) -> set:
        return {
            tuple(symbols[start : start + FILTER_BYTES])
            for start in range(len(symbols) - FILTER_BYTES + 1)
        }

    assert get_windows(data) <= set().union(*map(get_windows, chunks_of(data).tolist()))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = random_network()
    texts = [chunks_of(rng.bytes(size)) for size in (0, 50, 400)]
    targets = np.array([1, 0, 1])
    weights = np.ones(3)

    def loss(network: ByteNetwork) -> float:
        return -np.log(np.abs(1 - targets - network.probabilities(texts))).sum()

    for name, grad in network.gradient(texts, targets, weights)._asdict().items():
        step = rng.normal(0, 1e-6, grad.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-3
        ), name


def test_suffix_of_long_text_affects_score(spark):
    rows = [(1, "ab" * 600_000), (2, "ab" * 600_000 + "#!?")]
    scores = index_by_first_column(
        score_quality(make_documents_df(spark, rows), random_network())
    )
    assert abs(scores[1][0] - scores[2][0]) > 1e-4


def test_held_out_recall_meets_thresholds_on_sample_data(spark, sample):
    scores = index_by_first_column(queries.quality_scores(spark, sample))
    assert scores.keys() == {
        doc_id for (doc_id,) in read_rows(sample, "documents", "doc_id")
    }
    for doc_id, (held_out, score, predicted) in scores.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    true_labels = read_rows(sample, "labels", "doc_id", "quality")
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        is_correct = [
            scores[doc_id][2] == label
            for doc_id, quality in true_labels
            if quality == label and scores[doc_id][0]
        ]
        assert np.mean(is_correct) >= min_recall


def test_held_out_labels_are_excluded_from_training(spark):
    held_out_ids = [
        doc_id for doc_id in range(30) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    corpus_df = make_documents_df(
        spark, [(doc_id, make_random_text(doc_id, 20)) for doc_id in range(30)]
    )
    network = queries.fit_without_held_out(
        corpus_df, labels(spark, [(doc_id, 0) for doc_id in held_out_ids])
    )
    scores_df = score_quality(corpus_df, network)
    assert set(index_by_first_column(scores_df).values()) == {(0.5, 1)}


def test_training_is_unaffected_by_invalid_labels_and_partitioning(spark):
    valid_labels = [(1, 0), (5, 0), (7, 1), (9, 1)]
    invalid_labels = [(None, 1), (2, None), (3, 7), (4, 0), (4, 1), (9, 1), (999, 0)]
    baseline = fit_quality_model(
        make_documents_df(spark, make_edge_case_rows(), 1),
        labels(spark, valid_labels),
        FAST_TRAINING_CONFIG,
    )
    network = fit_quality_model(
        make_documents_df(spark, make_edge_case_rows(), 5),
        labels(spark, invalid_labels + valid_labels),
        FAST_TRAINING_CONFIG,
    )
    assert all(map(np.array_equal, baseline, network))

    scores = index_by_first_column(
        score_quality(make_documents_df(spark, make_edge_case_rows()), network)
    )
    assert scores.keys() == to_document_bytes(make_edge_case_rows()).keys()
    assert [scores[doc_id][1] for doc_id, _ in valid_labels] == [
        label for _, label in valid_labels
    ]
    assert scores[1] == pytest.approx(scores[2], abs=1e-6)


def test_empty_corpus_produces_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, labels(spark, []))
        ).collect()
        == []
    )
