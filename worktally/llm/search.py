"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards, and each block-shard pair is processed in a task of
bounded size; nothing is broadcast. Each task multiplies tile by tile and keeps the top k per query by partial selection.
The per-shard results are then merged by tree reduction, so no step handles more than a few top-k lists per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from worktally.llm.corpus import deduplicate_by_key

INT64 = np.iinfo(np.int64)


@dataclass(frozen=True)
class TilingConfig:
    """Partition and tile sizes. These do not affect results, apart from rounding in floating-point scores.

    Attributes:
        task_components: Approximate maximum number of vector components per block or shard.
        task_rows: Approximate maximum number of vectors per block or shard.
        tile_queries: Number of queries per matrix multiplication.
        tile_candidates: Number of candidates per matrix multiplication.
        fan_in: Number of top-k lists merged at once for each query.
    """

    task_components: int = 1 << 21
    task_rows: int = 1 << 15
    tile_queries: int = 256
    tile_candidates: int = 2048
    fan_in: int = 16

    def __post_init__(self) -> None:
        if (
            min(
                self.task_components,
                self.task_rows,
                self.tile_queries,
                self.tile_candidates,
                self.fan_in - 1,
            )
            < 1
        ):
            raise ValueError(
                "The sizes of a tiling must be at least 1, and its fan_in at least 2"
            )


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite numbers."""
    return coalesce(
        forall(vector, lambda component: F.abs(component.cast("double")) < math.inf),
        lit(False),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = False,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all candidates if there are fewer.

    Ties are broken by ascending id. Rows with a null id, a null vector, or a null or non-finite component are dropped.
    For duplicate ids, the greatest vector is kept. Shorter vectors are zero-padded, extra columns are ignored, and the
    result is empty if either input is empty. If both inputs contain integer vectors, the scores are integers, computed
    exactly at any magnitude and clamped to the range of a long.

    Args:
        queries: DataFrame with ``vec_id`` and ``vector`` columns.
        candidates: DataFrame with ``vec_id`` and ``vector`` columns.
        k: Number of results per query.
        skip_own: Whether to exclude the candidate with the same id as the query.
        tiling: Partition and tile sizes.

    Returns:
        DataFrame with ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` columns.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, numeric_type
    ), _filter_valid_vectors(candidates, numeric_type)
    n_blocks = _get_partition_count(queries, tiling, 1)
    n_shards = _get_partition_count(
        candidates,
        tiling,
        math.ceil(queries.sparkSession.sparkContext.defaultParallelism / n_blocks),
    )

    def search_cogroup(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        shard_top_k = _search_shard(block, shard.sort_by("vec_id"), k, skip_own, tiling)
        return shard_top_k.append_column("shard", pa.repeat(key[1], len(shard_top_k)))

    cogrouped = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).cogroup(
        _partition_and_replicate(candidates, "shard", n_shards, "block", n_blocks)
    )
    top_k = cogrouped.applyInArrow(
        search_cogroup,
        f"query_id long, best array<struct<score: {numeric_type}, vec_id: long>>, shard int",
    )
    while n_shards > 1:
        top_k = _merge_top_k(top_k, k, tiling.fan_in)
        n_shards = math.ceil(n_shards / tiling.fan_in)
    ranked = top_k.select("query_id", posexplode("best").alias("place", "hit"))
    return ranked.select(
        "query_id", (col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def _filter_valid_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    valid_vectors = vectors.filter(is_valid_vector(col("vector"))).select(
        "vec_id", col("vector").cast(f"array<{numeric_type}>")
    )
    return deduplicate_by_key(valid_vectors, "vec_id", ["vector"])


def _get_partition_count(vectors: DataFrame, tiling: TilingConfig, n_cores: int) -> int:
    """Return enough partitions to meet the task size limits, or more to use idle cores if each still fills a tile."""
    n_rows, width = vectors.select(count("*"), F.max(size("vector"))).first()
    min_partitions = max(
        n_rows / tiling.task_rows, n_rows * (width or 0) / tiling.task_components
    )
    return max(
        1, math.ceil(min_partitions), min(n_cores, n_rows // tiling.tile_candidates)
    )


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
):
    """Hash-partition vectors by id, replicate them for each partition of the other side, and group by block and shard."""
    vectors = vectors.withColumn(
        partition_col, pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
    )
    return vectors.withColumn(
        replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
    ).groupBy("block", "shard")


def _merge_top_k(top_k: DataFrame, k: int, fan_in: int) -> DataFrame:
    """Run one level of the tree reduction, merging the top-k lists of every ``fan_in`` adjacent shards."""

    def compare(left: Column, right: Column) -> Column:
        ranks_higher = (left["score"] > right["score"]) | (
            left["score"] == right["score"]
        ) & (left["vec_id"] < right["vec_id"])
        return when(left == right, 0).when(ranks_higher, -1).otherwise(1)

    merged = F.slice(array_sort(flatten(collect_list("best")), compare), 1, k)
    return top_k.groupBy("query_id", floor(col("shard") / fan_in).alias("shard")).agg(
        merged.alias("best")
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own: bool, tiling: TilingConfig
) -> pa.Table:
    """Return the ranked top-k candidates in ``shard`` for each query in ``block``. The shard must be sorted by id."""
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (block, shard)
    )
    queries = _to_matrix(block, width)
    candidates = _to_matrix(shard, width)
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    fetch_k = min(k + skip_own, len(candidates))
    scores = np.empty((len(queries), fetch_k), queries.dtype)
    indices = np.empty((len(queries), fetch_k), np.int64)
    for start in range(0, len(queries), tiling.tile_queries):
        rows = slice(start, start + tiling.tile_queries)
        scores[rows], indices[rows] = _tiled_top_k(
            queries[rows], candidates, fetch_k, tiling.tile_candidates
        )

    # Reverse before and after the stable sort to get descending scores with ties in ascending id order.
    order = fetch_k - 1 - np.argsort(scores[:, ::-1], axis=1, kind="stable")[:, ::-1]
    scores = np.take_along_axis(scores, order, 1)
    ids = candidate_ids[np.take_along_axis(indices, order, 1)]
    keep_mask = (ids != query_ids[:, None]) | (not skip_own)
    keep_mask &= keep_mask.cumsum(axis=1) <= k
    hits = pa.StructArray.from_arrays(
        [scores[keep_mask], ids[keep_mask]], ["score", "vec_id"]
    )
    offsets = np.append(0, keep_mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.table(
        {"query_id": query_ids, "best": pa.ListArray.from_arrays(offsets, hits)}
    )


def _tiled_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int, tile_size: int
) -> tuple[np.ndarray, np.ndarray]:
    scores = np.empty((len(queries), 0), queries.dtype)
    indices = np.empty((len(queries), 0), np.int64)
    for start in range(0, len(candidates), tile_size):
        tile_scores, tile_indices = _select_top_k(
            _compute_inner_products(queries, candidates[start : start + tile_size]), k
        )
        scores, top_positions = _select_top_k(np.hstack([scores, tile_scores]), k)
        indices = np.take_along_axis(
            np.hstack([indices, start + tile_indices]), top_positions, 1
        )
    return scores, indices


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and their column indices, in column order. Ties go to the lowest index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    keep_mask = scores >= threshold
    tied_rows = np.flatnonzero(keep_mask.sum(axis=1) > k)
    is_above = scores[tied_rows] > threshold[tied_rows]
    is_equal = scores[tied_rows] == threshold[tied_rows]
    keep_mask[tied_rows] = is_above | is_equal & (
        is_equal.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    )
    return scores[keep_mask].reshape(-1, k), np.nonzero(keep_mask)[1].reshape(-1, k)


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products. Integers are multiplied as doubles when no partial sum can lose precision."""
    left = queries.astype(np.float64, copy=False)
    right = candidates.astype(np.float64, copy=False)
    if queries.dtype == np.float64:
        return np.nan_to_num(left @ right.T, nan=-np.inf, posinf=np.inf, neginf=-np.inf)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T, INT64.min, INT64.max
    ).astype(np.int64)


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    components = pc.list_flatten(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), width), components.dtype)
    matrix[np.arange(width) < lengths[:, None]] = components
    return matrix
