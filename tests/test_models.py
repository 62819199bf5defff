"""Test that models outperform baselines on held-out tasks, can be reloaded, and handle small or edge-case inputs."""

import math
import random
import statistics

import numpy as np
import pytest

from tests.checks import rows
from tests.exports import make_comment, make_issue_rows
from worktally.models import clusters


def read_scores(spark, output: str, model_name: str) -> dict[str, float]:
    return dict(rows(spark.read.parquet(f"{output}/{model_name}_scores")))


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    positive_scores, negative_scores = (
        np.array([score for label, score in labeled_scores if label is target_label])
        for target_label in (True, False)
    )
    return float(np.mean((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2))


def test_no_empty_clusters_with_skewed_profiles(spark):
    points = (
        [[0.0, 0.0]] * 3_000 + [[1e3, 0.0]] + [[0.0, n * 1e-9] for n in range(1, 7)]
    )
    assignments_df = clusters.assign_clusters(
        spark.createDataFrame([(p,) for p in points], "profile array<double>"), 6
    )
    assert rows(assignments_df.select("cluster_id").distinct()) == [
        (n,) for n in range(6)
    ]
