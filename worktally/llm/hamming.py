"""Find all pairs of 64-bit fingerprints within a given Hamming distance using the generalized pigeonhole principle.

The bits are split into m partitions, each with a threshold (-1 skips the partition). If the thresholds sum to
``max_distance - m + 1``, any fingerprint within ``max_distance`` bits is within the threshold in at least one partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are chosen per fingerprint to minimize the
expected number of candidates, so a frequent value in one partition leads to a higher threshold in another. Correlated
bits are grouped together, which concentrates skew in one partition that can then be skipped.

The statistics cover all fingerprints and have a fixed size. They affect only the search cost, not the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from worktally.llm.batches import Batches
from worktally.llm.corpus import settle
from worktally.operators.keyed import skew_join

BITS = 64

# Maximum bits per histogram. Wider partitions are split into pieces that are assumed to be independent.
HISTOGRAM_BITS = 11


@dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, split into pieces with a distance histogram for each.

    ``shares[piece][value, d]`` is the fraction of fingerprints whose piece is at Hamming distance ``d`` from ``value``.
    """

    pieces: list[list[int]]
    shares: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return [bit for piece in self.pieces for bit in piece]

    def costs(self, bits: np.ndarray, total: int) -> np.ndarray:
        """Estimate the cost (probes plus expected candidates) per fingerprint and threshold, starting at -1."""
        n_distances = self.shares[0].shape[1]
        pmf = np.eye(1, n_distances).repeat(len(bits), axis=0)
        for piece, shares in zip(self.pieces, self.shares):
            piece_pmf = shares[_pack_piece_bits(bits, piece)]
            pmf = np.stack(
                [
                    (pmf[:, : d + 1] * piece_pmf[:, d::-1]).sum(axis=1)
                    for d in range(n_distances)
                ],
                1,
            )
        probe_counts = np.array(
            [math.comb(len(self.bits), distance) for distance in range(n_distances)],
            float,
        )
        return np.pad(np.cumsum(probe_counts + total * pmf, axis=1), ((0, 0), (1, 0)))


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    max_bucket: int | None = None,
) -> DataFrame:
    """Return the ``src`` and ``dst`` ids of each unique fingerprint pair that differs in at most ``max_distance`` bits.

    Args:
        fingerprints_df: A materialized table of ``id`` and ``fingerprint``, both unique.
        max_distance: Maximum Hamming distance.
        partitions: Number of bit partitions. The default gives a typical threshold of 1, which keeps partitions wide
            and buckets small even with billions of fingerprints.
        max_bucket: Maximum bucket size for pairwise comparison. Fingerprints in larger buckets instead look up every
            value within ``max_distance`` of their own, so the default is the number of such values.
    """
    partitions = partitions or max_distance // 2 + 1
    max_bucket = max_bucket or sum(
        math.comb(BITS, distance) for distance in range(max_distance + 1)
    )
    if not 0 <= max_distance < BITS or not 1 <= partitions <= BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and partitions from 1 to {BITS}"
        )
    total, parts = _profile_fingerprints(fingerprints_df, partitions, max_distance)
    keys = array(
        *(col("fingerprint").bitwiseAND(_bitmask(part.bits)) for part in parts)
    )

    def build_index(df: DataFrame) -> DataFrame:
        return df.select("id", "fingerprint", posexplode(keys).alias("part", "key"))

    bucket_sizes_df = build_index(fingerprints_df).groupBy("part", "key").count()
    hot_keys_df = settle(
        bucket_sizes_df.filter(col("count") > float(max_bucket)).select("part", "key")
    )
    if hot_keys_df.isEmpty():
        return _find_verified_pairs(
            _generate_probes(fingerprints_df, parts, total, max_distance),
            build_index(fingerprints_df),
            max_distance,
        )
    skewed_df = settle(
        skew_join(build_index(fingerprints_df), hot_keys_df, ["part", "key"])
        .select("id", "fingerprint")
        .distinct()
    )
    non_skewed_df = settle(fingerprints_df.join(skewed_df, "id", "left_anti"))
    pairs_df = _find_verified_pairs(
        _generate_probes(non_skewed_df, parts, total, max_distance),
        build_index(non_skewed_df),
        max_distance,
    )
    return pairs_df.unionByName(
        _enumerate_skewed_pairs(skewed_df, fingerprints_df, max_distance)
    )


def group_correlated_bits(correlation: np.ndarray, partitions: int) -> list[list[int]]:
    """Greedily group correlated bits into partitions of near-equal size.

    Each group is seeded with the most correlated unassigned bit, then extended with the bits most correlated with it.
    """
    affinity = np.abs(correlation) * (1 - np.eye(len(correlation)))
    unassigned = list(range(len(correlation)))
    groups = []
    for remaining in range(partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining):
            scores = affinity[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray], max_distance: int) -> np.ndarray:
    """Return the minimum-cost thresholds per fingerprint and partition that guarantee no false negatives.

    ``costs[partition][fingerprint, threshold + 1]`` is the cost of a threshold. Dynamic programming allocates a budget
    of exactly ``max_distance + 1`` units, where a threshold of t uses t + 1 units.
    """
    units = np.arange(max_distance + 2)
    rows = np.arange(len(costs[0]))
    prefix_units = units[:, None] - units
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        candidate_costs = np.where(
            prefix_units >= 0, min_costs[:, prefix_units] + cost[:, None, :], np.inf
        )
        choices.append(candidate_costs.argmin(axis=2))
        min_costs = candidate_costs.min(axis=2)
    remaining = np.full(len(rows), max_distance + 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[rows, remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)], axis=1) - 1


def _profile_fingerprints(
    fingerprints_df: DataFrame, partitions: int, max_distance: int
) -> tuple[int, list[BitPartition]]:
    """Return the fingerprint count and the bit partitions derived from bit correlations and histograms."""
    total = fingerprints_df.count()
    joint_probs = _aggregate_counts(
        fingerprints_df, lambda bits: bits.T.astype(float) @ bits, (BITS, BITS)
    ) / max(total, 1)
    covariance = joint_probs - np.outer(np.diag(joint_probs), np.diag(joint_probs))
    stddev = np.sqrt(np.diag(covariance)) + 1e-9
    groups = group_correlated_bits(covariance / np.outer(stddev, stddev), partitions)

    piece_groups = [
        [
            piece.tolist()
            for piece in np.array_split(bits, -(-len(bits) // HISTOGRAM_BITS))
        ]
        for bits in groups
    ]
    pieces = [piece for group in piece_groups for piece in group]

    def count_values(bits: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(
                    _pack_piece_bits(bits, piece), minlength=1 << HISTOGRAM_BITS
                )
                for piece in pieces
            ]
        )

    histograms = _aggregate_counts(
        fingerprints_df, count_values, (len(pieces), 1 << HISTOGRAM_BITS)
    ) / max(total, 1)
    values = np.arange(1 << HISTOGRAM_BITS, dtype=np.uint16)
    distances = np.bitwise_count(values[:, None] ^ values)
    shares = iter(
        np.stack(
            [histograms @ (distances == d) for d in range(max_distance + 1)], axis=2
        )
    )
    return total, [
        BitPartition(group, [next(shares) for _ in group]) for group in piece_groups
    ]


def _aggregate_counts(
    fingerprints_df: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    """Sum the arrays returned by ``count_fn`` over all fingerprints. Each task emits its partial sums once."""

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = sum(
            (count_fn(_unpack_bits(batch)) for batch in batches), np.zeros(shape)
        ).ravel()
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "amount": sums[cells]})

    partial_sums_df = fingerprints_df.select("fingerprint").mapInArrow(
        compute_partial_sums, "cell long, amount double"
    )
    sums = np.zeros(shape)
    for cell, amount in partial_sums_df.groupBy("cell").sum("amount").collect():
        sums.flat[cell] = amount
    return sums


def _generate_probes(
    fingerprints_df: DataFrame,
    parts: Sequence[BitPartition],
    total: int,
    max_distance: int,
) -> DataFrame:
    """Generate one probe row for every ``part`` and ``key`` within each fingerprint's thresholds."""

    def assign_thresholds(batches: Batches) -> Batches:
        for batch in batches:
            bits = _unpack_bits(batch)
            thresholds = allocate_thresholds(
                [part.costs(bits, total) for part in parts], max_distance
            )
            row_idx, part_idx = np.nonzero(thresholds >= 0)
            selected = batch.take(row_idx).append_column(
                "part", pa.array(part_idx, pa.int32())
            )
            yield selected.append_column(
                "threshold", pa.array(thresholds[row_idx, part_idx], pa.int32())
            )

    schema = "id long, fingerprint long, part int, threshold int"
    thresholds_df = fingerprints_df.select("id", "fingerprint").mapInArrow(
        assign_thresholds, schema
    )
    part_mask = array(*(_bitmask(part.bits) for part in parts))[col("part")]
    bit_masks = array(
        *(array(*(_bitmask([bit]) for bit in part.bits)) for part in parts)
    )[col("part")]
    probes_df = _explode_flip_masks(
        thresholds_df, bit_masks, col("threshold"), max_distance
    )
    key = col("fingerprint").bitwiseXOR(col("flips")).bitwiseAND(part_mask)
    return probes_df.select(
        col("id").alias("src"),
        col("fingerprint").alias("sought"),
        "part",
        key.alias("key"),
    )


def _find_verified_pairs(
    probes_df: DataFrame, index_df: DataFrame, max_distance: int
) -> DataFrame:
    """Join probes to the index and keep the candidate pairs within ``max_distance``.

    Each pair is found in both directions, so only the one with the greater id as ``src`` is kept.
    """
    distance = bit_count(col("sought").bitwiseXOR(col("fingerprint")))
    candidates_df = probes_df.join(index_df.hint("shuffle_hash"), ["part", "key"])
    matches_df = candidates_df.filter(
        (col("id") < col("src")) & (distance <= max_distance)
    )
    return matches_df.select("src", col("id").alias("dst")).distinct()


def _enumerate_skewed_pairs(
    skewed_df: DataFrame, fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Find the pairs for fingerprints in oversized buckets by equi-joining on every value within ``max_distance``."""
    bit_masks = array(*(_bitmask([bit]) for bit in range(BITS)))
    probes_df = _explode_flip_masks(
        skewed_df, bit_masks, lit(max_distance), max_distance
    ).filter(col("flips") != 0)
    probes_df = probes_df.select(
        col("id").alias("own"),
        col("fingerprint").bitwiseXOR(col("flips")).alias("fingerprint"),
    )
    matches_df = probes_df.join(fingerprints_df.hint("shuffle_hash"), "fingerprint")
    return matches_df.select(
        greatest("own", "id").alias("src"), least("own", "id").alias("dst")
    ).distinct()


def _explode_flip_masks(
    df: DataFrame, bit_masks: Column, threshold: Column, max_flips: int
) -> DataFrame:
    """Explode each row into one ``flips`` mask per combination of up to ``threshold`` of the single-bit ``bit_masks``.

    Each step either stops (``choice`` is 0) or adds a bit that precedes the previously added one in ``bit_masks``.
    """
    df = df.withColumns({"flips": lit(0).cast("long"), "choice": size(bit_masks) + 1})
    for step in range(max_flips):
        max_choice = when(
            threshold > step, greatest(col("choice") - 1, lit(0))
        ).otherwise(0)
        df = df.withColumn("choice", explode(sequence(lit(0), max_choice)))
        next_bit = coalesce(get(bit_masks, col("choice") - 1), lit(0))
        df = df.withColumn("flips", col("flips").bitwiseXOR(next_bit))
    return df


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    fingerprints = batch["fingerprint"].to_numpy().astype("<i8")
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _pack_piece_bits(bits: np.ndarray, piece: Sequence[int]) -> np.ndarray:
    return bits[:, piece] @ (1 << np.arange(len(piece)))


def _bitmask(bits: Sequence[int]) -> Column:
    unsigned = sum(1 << bit for bit in bits)
    return lit(unsigned - (unsigned >> (BITS - 1) << BITS)).cast("long")
