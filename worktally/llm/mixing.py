"""Weighted source mixing for documents that may belong to multiple sources.

Documents with the same set of sources form a pool, and only pool totals are passed to the min-cost flow solver in
:mod:`worktally.llm.flow`. Each connected component of sources linked by shared documents is solved independently.
Each pool's documents are then assigned consecutive token offsets in a seeded order, repeated for each epoch, and each
source gets a contiguous range of offsets. Running totals are computed in blocks, so pool sizes may be arbitrarily
skewed. If a range ends inside a long document, a few better-fitting documents from the last epoch correct the error.
"""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from worktally.llm.batches import map_rows
from worktally.llm.corpus import deduplicate_by_key, settle, encode_utf8
from worktally.llm.flow import route_tokens
from worktally.operators.graph import connected_components
from worktally.operators.keyed import skew_join, null_safe_skew_join
from worktally.operators.ordered import with_running_aggregates


def measure_documents(documents: DataFrame, sources: Column) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id``, ``size`` (words, split on ASCII whitespace) and ``sources``.

    ``sources`` is an array of source names, where null is a valid name. A document with a null or empty array belongs
    to no source and is never sampled. Null texts, null or duplicate ids and extra columns are handled as described in
    :mod:`worktally.llm.corpus`. Ties on text are broken by keeping the greatest ``sources`` value.
    """
    source_names = array_sort(
        array_distinct(coalesce(sources.cast("array<string>"), array()))
    )
    deduplicated = deduplicate_by_key(
        documents.select("doc_id", "text", source_names.alias("sources")),
        "doc_id",
        ["text", "sources"],
    )

    def count_words(rows):
        return (
            (doc_id, len(data.split()), doc_sources)
            for doc_id, data, doc_sources in rows
        )

    texts = deduplicated.select("doc_id", encode_utf8("text").alias("data"), "sources")
    return settle(
        map_rows(texts, count_words, "doc_id long, size long, sources array<string>")
    )


def compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum document sizes into a ``source_size`` per ``source``. Shared documents count toward each of their sources."""
    exploded = doc_sizes.select(explode("sources").alias("source"), "size")
    return exploded.groupBy("source").agg(F.sum("size").alias("source_size"))


def compute_capped_targets(
    sources: DataFrame, budget: float, max_passes: int = 3
) -> DataFrame:
    """Add a ``target`` column that splits ``budget`` tokens across rows of ``source``, ``source_size`` and ``weight``.

    Targets are capped at ``max_passes`` times the source size, and the excess is redistributed by weight until no
    target exceeds its cap. If the budget exceeds the total capacity, each source gets its cap. Sources with a null or
    non-positive weight get a target of zero.
    """
    sources = settle(sources)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size").cast("double") * max_passes
    tokens_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * tokens_per_weight >= cap)
        capped_tokens, uncapped_weight = sources.select(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_tokens_per_weight = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn("target", least(weight * tokens_per_weight, cap))
        tokens_per_weight = next_tokens_per_weight


def mix_sources(
    doc_sizes: DataFrame,
    targets: DataFrame,
    max_passes: int = 3,
    seed: int = 0,
    corrections: int = 2,
) -> DataFrame:
    """Sample whole documents to meet each source's target with minimal repetition.

    Each sample of a document counts toward one source, and a document is sampled at most ``max_passes`` times in total.
    A source that samples from a single pool ends within half a document of its target; otherwise it ends within one
    document per pool. Infeasible targets, such as when sources compete for too few documents, are met up to the maximum
    flow. Documents with no words and sources with no target are skipped. Empty input produces empty output.

    Args:
        doc_sizes: Output of :func:`measure_documents`.
        targets: One row per source, with ``source`` and ``target`` columns.
        max_passes: Maximum number of times a document may be sampled.
        seed: Determines which documents a partial epoch samples, independently of the input partitioning.
        corrections: Maximum number of documents to add to or drop from each pool's last epoch to get closer to the
            target. Each correction costs one scan of the ids.

    Returns:
        One row per sample with ``doc_id``, ``size``, the ``source`` it counts toward and the zero-based ``epoch``.
    """
    if max_passes < 1 or corrections < 0:
        raise ValueError("max_passes must be at least 1, and corrections at least 0")
    documents = doc_sizes.where(col("size") > 0).select(
        "doc_id", "size", to_json("sources").alias("pool")
    )
    pools = settle(documents.groupBy("pool").agg(F.sum("size").alias("pool_size")))
    ranges = settle(_allocate_pool_ranges(pools, targets, max_passes))

    documents = documents.withColumn("lot", xxhash64(lit(seed), "doc_id"))
    doc_offsets = with_running_aggregates(
        documents, ["pool"], ["lot", "doc_id"], sums={"before": col("size")}
    )
    doc_epochs = skew_join(doc_offsets, ranges, "pool").withColumn(
        "epoch", explode(lit(list(range(max_passes))))
    )
    midpoint = col("epoch") * col("pool_size") + col("before") + expr("size DIV 2")
    is_sampled = midpoint < col("end")
    is_optional = col("is_last") & (col("epoch") == expr("(`end` - 1) DIV pool_size"))
    target_size = when(col("is_last"), col("end") - col("start"))
    sampling_cols = (
        is_sampled.alias("drawn"),
        is_optional.alias("optional"),
        target_size.alias("wanted"),
    )
    candidates = doc_epochs.where(
        (col("start") <= midpoint) & (is_sampled | is_optional)
    )
    candidates = settle(
        candidates.select("doc_id", "size", "source", "epoch", "pool", *sampling_cols)
    )
    for _ in range(corrections):
        candidates = settle(_correct_sample(candidates, seed), superseded=candidates)
    return candidates.where("drawn").select("doc_id", "size", "source", "epoch")


def _correct_sample(candidates: DataFrame, seed: int) -> DataFrame:
    """In each pool, toggle ``drawn`` on the ``optional`` row that brings the last source closest to ``wanted``.

    Only the last source's range is adjacent to the unsampled documents, so two sources cannot select the same one.
    """
    size, is_sampled = col("size"), col("drawn")
    shortfall = F.max("wanted") - F.sum(when(is_sampled, size).otherwise(0))
    gaps = settle(
        candidates.dropna(subset="wanted").groupBy("pool").agg(shortfall.alias("gap"))
    )
    new_gap = F.abs(col("gap") + when(is_sampled, size).otherwise(-size))
    improvements = skew_join(candidates.where("optional"), gaps, "pool").where(
        new_gap < F.abs("gap")
    )
    sort_key = struct(new_gap, xxhash64(lit(seed), "doc_id"), "doc_id")
    best_per_pool = improvements.groupBy("pool").agg(
        F.min(sort_key)["doc_id"].alias("chosen")
    )
    should_toggle = col("optional") & col("doc_id").eqNullSafe(col("chosen"))
    return (
        skew_join(candidates, settle(best_per_pool), "pool", "left")
        .withColumn("drawn", is_sampled != should_toggle)
        .drop("chosen")
    )


def _allocate_pool_ranges(
    pools: DataFrame, targets: DataFrame, max_passes: int
) -> DataFrame:
    """Allocate a token offset range, from ``start`` to ``end``, to each ``source`` that samples from a ``pool``."""
    source_names = from_json("pool", "array<string>")
    first_source = to_json(F.slice(source_names, 1, 1))
    edges = pools.select(
        "pool",
        "pool_size",
        first_source.alias("src"),
        explode(source_names).alias("source"),
    )
    components = connected_components(
        edges.select("src", to_json(array("source")).alias("dst")).distinct()
    )
    edges = skew_join(edges, components.withColumnRenamed("node", "src"), "src", "left")
    quotas = targets.select("source", F.round("target").cast("long").alias("quota"))
    edges = null_safe_skew_join(edges, quotas.where(col("quota") > 0), ["source"])

    def solve_component(component: pd.DataFrame) -> pd.DataFrame:
        pool_sizes = dict(
            sorted(zip(component["pool"], component["pool_size"].tolist()))
        )
        pool_sources = {pool: json.loads(pool) for pool in pool_sizes}
        flows = route_tokens(
            pool_sizes,
            pool_sources,
            dict(zip(component["source"], component["quota"].tolist())),
            max_passes,
        )
        rows = []
        for pool, size in pool_sizes.items():
            end = 0
            for source in pool_sources[pool]:
                if n_tokens := flows.get((pool, source)):
                    rows.append((pool, size, source, end, end := end + n_tokens))
        return pd.DataFrame(
            rows, columns=["pool", "pool_size", "source", "start", "end"]
        )

    edges = edges.select(
        coalesce("component", "src").alias("network"),
        "pool",
        "pool_size",
        "source",
        "quota",
    )
    schema = "pool string, pool_size long, source string, start long, end long"
    ranges = edges.groupBy("network").applyInPandas(solve_component, schema)
    return ranges.withColumn(
        "is_last", col("end") == F.max("end").over(Window.partitionBy("pool"))
    )
