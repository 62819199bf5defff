"""Tests that pigeonhole Hamming search and SimHash grouping match an all-pairs fingerprint comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpora import (
    to_document_bytes,
    index_by_first_column,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_rows,
)
from worktally.llm import queries
from worktally.llm.hamming import (
    BitPartition,
    allocate_thresholds,
    find_hamming_pairs,
    group_correlated_bits,
)
from worktally.llm.simhash import near_duplicate_groups, simhash
from worktally.scratch import stage


def reference_simhash(data: bytes) -> int:
    words = data.lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def brute_force(rows) -> dict:
    fingerprints = {
        doc_id: reference_simhash(data)
        for doc_id, data in to_document_bytes(rows).items()
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (fingerprints[doc_id], min(group)) for doc_id, group in groups.items()
    }


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    expected = spark.range(1).select(xxhash64(lit("one tÉ"))).first()[0]
    assert simhash(" ONE\n\tTÉ ".encode(), 3) == expected


def test_thresholds_minimize_cost_without_false_negatives():
    rng = np.random.default_rng(0)
    for partitions, distance in product((1, 2, 4), (0, 2, 3)):
        costs = [
            np.pad(rng.random((20, distance + 1)).cumsum(axis=1), ((0, 0), (1, 0)))
            for _ in range(partitions)
        ]
        valid_thresholds = [
            t
            for t in product(range(-1, distance + 1), repeat=partitions)
            if sum(t) == distance - partitions + 1
        ]
        for row, thresholds in enumerate(allocate_thresholds(costs, distance)):
            assert tuple(thresholds) == min(
                valid_thresholds,
                key=lambda t: sum(cost[row, n + 1] for cost, n in zip(costs, t)),
            )


def test_thresholds_skip_bit_partition_where_fingerprint_is_frequent():
    dense = BitPartition([[0]], [np.array([[0.9, 0.1, 0], [0, 0.9, 0]])])
    sparse = BitPartition([[1]], [np.zeros((2, 3))])
    bits = np.array([[0, 0], [1, 0]])
    costs = [partition.costs(bits, 10**6) for partition in (dense, sparse)]
    assert allocate_thresholds(costs, 2)[0].tolist() == [-1, 2]
    assert costs[0][1].tolist() == [0, 1, 900_002, 900_002]


def test_correlated_bits_share_a_partition():
    bits = np.arange(64)
    groups = group_correlated_bits(
        np.where(bits[:, None] % 2 == bits % 2, -0.8, 0.01), 2
    )
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


@pytest.mark.parametrize(
    ("distance", "partitions", "max_bucket"),
    [(2, None, None), (2, 3, 4), (1, None, None), (3, None, None)],
)
def test_finds_all_hamming_pairs_in_skewed_fingerprints(
    spark, distance, partitions, max_bucket
):
    rng = random.Random(distance)
    values = {0, 2**63, 2**64 - 1} | {
        rng.getrandbits(bits) for bits in (12, 30, 64) for _ in range(250)
    }
    for value in sorted(values):
        values.add(
            value
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    rows = list(enumerate(values))
    fingerprints_df = stage(
        spark.createDataFrame(
            [(n, to_signed_int64(value)) for n, value in rows],
            "id long, fingerprint long",
        )
    )
    expected = [
        (high_id, low_id)
        for (low_id, a), (high_id, b) in combinations(rows, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert sorted(
        find_hamming_pairs(fingerprints_df, distance, partitions, max_bucket).collect()
    ) == sorted(expected)


def make_near_duplicate_chain() -> list[tuple]:
    """Build texts that each differ slightly from the previous one, so the first and last match only transitively."""
    words = make_random_text(1, 1500).split()
    return [
        (100 - step, " ".join(words[step * 2 :] + [f"w{n}" for n in range(step)]))
        for step in range(40)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows(),
        [],
        make_near_duplicate_chain(),
        [(1, "a b c d " * 20_000)],
    ],
    ids=["odd", "none", "chain", "long"],
)
def test_groups_match_brute_force(spark, rows):
    expected = {
        doc_id: (to_signed_int64(value), group)
        for doc_id, (value, group) in brute_force(rows).items()
    }
    assert (
        index_by_first_column(near_duplicate_groups(make_documents_df(spark, rows)))
        == expected
    )


def test_near_duplicates_matches_brute_force_on_sample_data(spark, tiny):
    expected = brute_force(read_rows(tiny, "documents", "doc_id", "text"))
    result = index_by_first_column(queries.near_duplicates(spark, tiny))
    assert result == {
        doc_id: (f"{value:016x}", group) for doc_id, (value, group) in expected.items()
    }
