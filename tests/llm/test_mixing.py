"""Tests for min-cost max-flow token allocation and the document sampling based on it."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import read_rows, with_clashing_columns
from worktally.llm import queries
from worktally.llm.flow import STEPS_PER_PASS, route_tokens
from worktally.llm.mixing import compute_capped_targets, measure_documents, mix_sources


def make_measured_df(spark, rows, num_partitions: int = 3):
    df = spark.createDataFrame(
        rows, "doc_id long, text string, tags array<string>"
    ).repartition(num_partitions)
    return measure_documents(with_clashing_columns(df), col("tags"))


def make_targets_df(spark, targets: dict):
    return spark.createDataFrame(
        [(name, float(n)) for name, n in targets.items()],
        "source string, target double",
    )


def sum_by_key(pairs) -> Counter:
    totals = Counter()
    for key, amount in pairs:
        totals[key] += amount
    return totals


def test_route_tokens_matches_brute_force_min_cost_max_flow():
    rng = random.Random(0)
    pool_sources = {"p": ["a", "b"], "q": ["a"], "r": ["b", "c"]}
    arcs = [
        (pool, source) for pool, sources in pool_sources.items() for source in sources
    ]
    for _ in range(40):
        sizes, quotas = {pool: rng.randint(1, 3) for pool in pool_sources}, {
            name: rng.randint(0, 5) for name in "abc"
        }

        def score_flow(flow: dict) -> tuple:
            used = sum_by_key((pool, amount) for (pool, _), amount in flow.items())
            allocated = sum_by_key(
                (source, amount) for (_, source), amount in flow.items()
            )
            is_feasible = all(used[p] <= 2 * sizes[p] for p in sizes) and all(
                allocated[s] <= quotas[s] for s in quotas
            )
            cost = sum(
                -(-token * STEPS_PER_PASS // sizes[p])
                for p in sizes
                for token in range(1, used[p] + 1)
            )
            return is_feasible, used.total(), -cost

        all_flows = (
            dict(zip(arcs, amounts))
            for amounts in product(*(range(quotas[source] + 1) for _, source in arcs))
        )
        assert score_flow(route_tokens(sizes, pool_sources, quotas, 2)) == max(
            map(score_flow, all_flows)
        )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    rows = [
        ("a", 1, 1.0),
        ("b", 9, 1.0),
        ("c", 100, 2.0),
        (None, 0, 1.0),
        ("e", 5, 0.0),
        ("f", 5, None),
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    targets = dict(
        compute_capped_targets(sources_df, 100).select("source", "target").collect()
    )
    assert targets == pytest.approx({"a": 3, "b": 27, "c": 70, None: 0, "e": 0, "f": 0})
    assert (
        dict(
            compute_capped_targets(sources_df, 10**6)
            .select("source", "target")
            .collect()
        )["c"]
        == 300
    )


def test_shared_documents_are_assigned_to_minimize_repeats(spark):
    tags = [["web"]] * 20 + [["web", "code"]] * 10 + [["code"]] * 2
    corpus_df = make_measured_df(
        spark, [(doc_id, "w " * 16, names) for doc_id, names in enumerate(tags)]
    )
    sampled_rows = mix_sources(
        corpus_df, make_targets_df(spark, {"web": 320, "code": 192})
    ).collect()
    assert sorted(sampled_rows) == [
        (doc_id, 16, "web" if doc_id < 20 else "code", 0) for doc_id in range(32)
    ]


def test_max_passes_is_enforced_across_sources(spark):
    corpus_df = make_measured_df(
        spark, [(doc_id, "w w", ["a", "b"]) for doc_id in range(5)]
    )
    sampled_rows = mix_sources(
        corpus_df, make_targets_df(spark, {"a": 20, "b": 20}), max_passes=3
    ).collect()
    assert sorted((row.doc_id, row.epoch) for row in sampled_rows) == list(
        product(range(5), range(3))
    )
    assert (
        max(sum_by_key((row.source, row.size) for row in sampled_rows).values()) <= 20
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = [(doc_id, "w " * (1 + doc_id % 9), ["hot"]) for doc_id in range(600)]

    def sample_documents(num_partitions: int, seed: int) -> list:
        corpus_df = make_measured_df(spark, rows, num_partitions)
        return sorted(
            mix_sources(
                corpus_df, make_targets_df(spark, {"hot": 4000}), seed=seed
            ).collect()
        )

    baseline = sample_documents(1, 0)
    assert baseline == sample_documents(7, 0) != sample_documents(1, 1)
    assert sum(row.size for row in baseline) == pytest.approx(4000, abs=5)


def test_corrections_reduce_target_error_and_keep_repeats_balanced(spark):
    rng = random.Random(0)
    targets = {str(source): 600 + 150 * source for source in range(12)}
    sizes = [
        rng.randint(400, 900) if doc_id % 10 == 0 else rng.randint(1, 150)
        for doc_id in range(240)
    ]
    corpus_df = make_measured_df(
        spark,
        [
            (doc_id, "w " * size, [str(doc_id // 20)])
            for doc_id, size in enumerate(sizes)
        ],
    )

    def compute_errors(sampled_rows: list) -> list[int]:
        totals = sum_by_key((row.source, row.size) for row in sampled_rows)
        return [abs(totals[source] - target) for source, target in targets.items()]

    baseline, corrected = (
        mix_sources(corpus_df, make_targets_df(spark, targets), corrections=n).collect()
        for n in (0, 2)
    )
    assert all(
        after <= before
        for before, after in zip(compute_errors(baseline), compute_errors(corrected))
    )
    assert sum(compute_errors(corrected)) < sum(compute_errors(baseline)) / 3
    assert (
        max(Counter(row.source for row in set(baseline) ^ set(corrected)).values()) <= 2
    )
    doc_counts = Counter(row.doc_id for row in corrected)
    assert {(row.doc_id, row.epoch) for row in corrected} == {
        (i, epoch) for i in doc_counts for epoch in range(doc_counts[i])
    }
    for first_id in range(0, len(sizes), 20):
        source_doc_counts = [
            doc_counts[doc_id] for doc_id in range(first_id, first_id + 20)
        ]
        assert max(source_doc_counts) - min(source_doc_counts) <= 1


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [
        (None, "no id", ["a"]),
        (1, None, ["a"]),
        (2, "x " * 50_000, ["a", "a"]),
        (3, "x\ty", [None]),
        (3, "x\ty", [None]),
        (4, "x", None),
        (5, "x", []),
        (6, "x", ["no target"]),
        (7, "x", ['"quoted", \\', ""]),
    ]
    sampled_df = mix_sources(
        make_measured_df(spark, rows),
        make_targets_df(spark, {"a": 50_000, None: 4, "": 1, "no documents": 9}),
    )
    assert sorted(sampled_df.collect()) == [
        (2, 50_000, "a", 0),
        (3, 2, None, 0),
        (3, 2, None, 1),
        (7, 1, "", 0),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["none", "no words"]
)
def test_corpus_without_words_produces_empty_mix(spark, rows):
    _, targets_df, sampled_df = queries.mix_with_cyclic_weights(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    assert sampled_df.collect() == [] and [
        row.target for row in targets_df.collect()
    ] == [0] * len(rows)


def test_source_weights_follow_code_point_order_with_nulls_last(spark):
    rows = [
        (doc_id, "w " * 9, source)
        for doc_id, source in enumerate([None, "é", "a", "Z", ""])
    ]
    _, targets_df, _ = queries.mix_with_cyclic_weights(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    assert dict(targets_df.select("source", "target").collect()) == {
        "": 5,
        "Z": 10,
        "a": 15,
        "é": 5,
        None: 10,
    }


def test_source_mix_meets_targets_on_sample_data(spark, sample):
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in read_rows(sample, "documents", "doc_id", "text")
    }
    rows = queries.source_mix(spark, sample).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.02)
