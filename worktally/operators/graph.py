"""Graph algorithms implemented as iterative joins over an edge table of distinct ``src``, ``dst`` pairs.

Each algorithm runs to convergence, with no depth limit. Every iteration is staged in shared storage, so losing an
executor recomputes only part of one iteration. All of them use pointer jumping or similar shortcutting, so the number
of iterations is roughly logarithmic in the length of a chain. Every table grows with the graph, so none is broadcast.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from worktally.operators.keyed import with_shuffle_hint, shuffle_skew_join
from worktally.scratch import restage, stage

# Inline a blocker's rules only if it and the node each have at most this many blockers, or it has at most one.
MAX_INLINED_RULES = 8


def shortest_paths(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Return ``src``, ``dst`` and the minimum ``hops`` from each node to every other reachable node.

    If ``sources``, a table of ``src``, is given, only paths from those nodes are computed.
    Each iteration extends newly improved paths by one edge, and all paths by a pointer jump. A node has at most one
    jump, whose length doubles each iteration. A jump may give a suboptimal path, which a later iteration corrects.
    """
    edges = stage(_drop_self_loops(edges))
    source_edges = (
        edges
        if sources is None
        else shuffle_skew_join(edges, sources, "src", "left_semi")
    )
    paths = stage(source_edges.withColumns({"hops": lit(1), "improved": lit(True)}))
    jumps = _iter_pointer_jumps(edges)
    while not paths.filter("improved").isEmpty():
        extended = _extend_paths(paths.filter("improved"), edges, 1).unionByName(
            _extend_paths(paths, *next(jumps))
        )
        previous = paths.select("src", "dst", "hops", col("hops").alias("before"))
        is_improved = ~F.min("hops").eqNullSafe(F.min("before"))
        candidates = previous.unionByName(
            extended.filter(col("src") != col("dst")), allowMissingColumns=True
        )
        shortest = candidates.groupBy("src", "dst").agg(
            F.min("hops").alias("hops"), is_improved.alias("improved")
        )
        paths = restage(paths, shortest)
    return paths.drop("improved")


def upstream_totals(
    edges: DataFrame, values: DataFrame, kind: str, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per ``node`` and ``kind`` over the node and all its ancestors, counting each once.

    ``values`` has one row of ``node``, ``kind`` and the measures per node. In the result, ``hops`` is the maximum
    shortest-path distance from those nodes.

    In-trees entering the graph and out-trees leaving it are aggregated without materializing node pairs. The
    transitive closure is computed only for the remaining core, where paths fork and merge or form cycles. Within
    the core, nodes with no incoming edges and identical successors are merged into one.
    """

    def aggregate_measures(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, kind).agg(
            *(F.sum(m).alias(m) for m in measures), F.max("hops").alias("hops")
        )

    def propagate_totals(
        totals: DataFrame, senders: DataFrame, paths: DataFrame
    ) -> DataFrame:
        messages = shuffle_skew_join(
            paths.toDF("node", "dst", "length"), senders, "node"
        )
        hops = (col("hops") + col("length")).alias("hops")
        contributions = messages.select(col("dst").alias("node"), kind, *measures, hops)
        return restage(
            totals, aggregate_measures(totals.unionByName(contributions), "node")
        )

    def propagate_through_forest(totals: DataFrame, forest: DataFrame) -> DataFrame:
        jumps, length = stage(forest), 1
        while not jumps.isEmpty():
            totals = propagate_totals(
                totals, totals, jumps.withColumn("hops", lit(length))
            )
            jumps = restage(jumps, _double_jumps(jumps))
            length = 2 * length
        return totals

    edges = stage(_drop_self_loops(edges))
    in_trees = _tree_edges(edges)
    remaining = stage(
        edges.join(with_shuffle_hint(in_trees.select("src")), "src", "left_anti")
    )
    out_trees = _reverse_edges(_tree_edges(_reverse_edges(remaining)))
    core = stage(
        shuffle_skew_join(remaining, out_trees.select("dst"), "dst", "left_anti")
    )
    totals = propagate_through_forest(
        stage(values.select("node", kind, *measures, lit(0).alias("hops"))), in_trees
    )

    # An adjacency list fits in one row because it holds the links of a single issue.
    adjacency = core.groupBy(col("src").alias("node")).agg(
        sort_array(collect_list("dst")).alias("successors")
    )
    dst_nodes = core.select(col("dst").alias("node"), "dst").distinct()
    surrogate_key = coalesce("dst", sha2(to_json("successors"), 256))
    senders = adjacency.join(with_shuffle_hint(dst_nodes), "node", "left").join(
        with_shuffle_hint(totals), "node"
    )
    senders = stage(
        aggregate_measures(
            senders.withColumn("node", surrogate_key), "node", "successors"
        )
    )
    paths = shortest_paths(
        senders.select(
            col("node").alias("src"), explode("successors").alias("dst")
        ).distinct()
    )
    return propagate_through_forest(propagate_totals(totals, senders, paths), out_trees)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with its ``component``, identified by the component's minimum node ID.

    Edge direction is ignored. This is the alternating large-star and small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never exceeds the initial edge count.
    """
    pairs = _drop_self_loops(edges).select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    pairs = stage(pairs.withColumn("moved", lit(True)))
    while not pairs.filter("moved").isEmpty():
        pairs = restage(pairs, _small_star(_large_star(pairs)))
    members = pairs.select(col("high").alias("node"), col("low").alias("component"))
    return members.unionByName(
        members.select("component").distinct().withColumn("node", col("component"))
    )


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` on a cycle with its ``group``, a representative of its strongly connected component.

    Label propagation finds each node's minimum descendant and minimum ancestor in a fixed pseudo-random order.
    If they are the same node, it represents the component. Otherwise the node can only share a component with
    nodes that have the same two labels, so all other edges are dropped and the search repeats on the remainder.
    Node pairs are never materialized, so the cost of a large component depends only on its edges.
    """
    edges = stage(edges.select("src", "dst"))
    components = edges.select(
        col("src").alias("node"), col("dst").alias("group")
    ).filter(lit(False))
    remaining = _trim(_drop_self_loops(edges))
    while not remaining.isEmpty():
        labels = stage(_propagate_min_labels(remaining))
        is_resolved = col("downstream") == col("upstream")
        components = components.unionByName(
            labels.filter(is_resolved).select("node", col("upstream").alias("group"))
        )
        remaining = _trim(
            _edges_within(
                remaining, labels.filter(~is_resolved), struct("downstream", "upstream")
            )
        )
        remaining = _keep_edges_reaching_cycles(remaining)

    # A single-node component is cyclic only if it has a self-loop.
    non_roots = components.filter(col("node") != col("group"))
    self_loops = edges.filter(col("src") == col("dst")).select(col("src").alias("node"))
    self_loop_roots = self_loops.join(with_shuffle_hint(non_roots), "node", "left_anti")
    roots = non_roots.select(col("group").alias("node")).unionByName(self_loop_roots)
    return non_roots.unionByName(roots.distinct().withColumn("group", col("node")))


def longest_paths(rules: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each ``node`` with the minimum value of each measure that satisfies all of its rules.

    A rule is a lower-bound constraint: a row of ``node``, ``blocker`` and one integer offset per measure. The node's
    value must be at least the blocker's plus the offset or, if ``blocker`` is null, at least the offset itself.
    Nodes that lie on a cycle or reach one are omitted.

    Each iteration inlines the rules of blockers into the rules that reference them. This resolves every node whose
    blockers are resolved, and halves the length of every chain with low fan-out.
    """
    nodes = stage(_aggregate_rules(rules, measures))
    resolved = [nodes.filter(col("blockers") == 0)]
    while not resolved[-1].isEmpty():
        unresolved = nodes.filter(col("blockers") > 0)
        inlinable = reduce(
            DataFrame.unionByName,
            resolved,
            unresolved.filter(col("blockers") <= MAX_INLINED_RULES),
        )
        nodes = stage(
            _aggregate_rules(_inline_rules(unresolved, inlinable, measures), measures)
        )
        resolved.append(nodes.filter(col("blockers") == 0))
    return (
        reduce(DataFrame.unionByName, resolved)
        .select("node", inline("rules"))
        .drop("blocker")
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").filter(col("src") != col("dst"))


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("dst").alias("src"), col("src").alias("dst"))


def _extend_paths(paths: DataFrame, steps: DataFrame, length: int) -> DataFrame:
    """Extend each path by every step that starts at its destination, adding ``length`` hops."""
    joined = shuffle_skew_join(
        paths.withColumnRenamed("dst", "via"),
        steps.withColumnRenamed("src", "via"),
        "via",
    )
    return joined.select("src", "dst", (col("hops") + length).alias("hops"))


def _double_jumps(jumps: DataFrame) -> DataFrame:
    return _extend_paths(jumps.withColumn("hops", lit(0)), jumps, 0).drop("hops")


def _iter_pointer_jumps(edges: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield jump tables and their lengths, following each node's minimum successor for 2, 4, 8, ... hops.

    Edges into sink nodes are skipped. Once the length exceeds any possible path, it restarts at 2.
    """
    non_sink_edges = shuffle_skew_join(
        edges, edges.select(col("src").alias("dst")).distinct(), "dst", "left_semi"
    )
    successors = stage(non_sink_edges.groupBy("src").agg(F.min("dst").alias("dst")))
    node_count = successors.count()
    jumps = stage(_double_jumps(successors))
    length = 2
    while True:
        yield jumps, length
        half_jumps, length = (
            (jumps, 2 * length)
            if length < node_count and not jumps.isEmpty()
            else (successors, 2)
        )
        jumps = restage(jumps, _double_jumps(half_jumps))


def _tree_edges(edges: DataFrame) -> DataFrame:
    """Return the in-tree edges: those whose source is neither part of nor reachable from a fork or cycle.

    Among nodes with out-degree 1, the ``forked`` flag propagates along a ``far`` pointer whose distance doubles each
    iteration. Once the set of pointer targets stops shrinking, it contains exactly the nodes on cycles.
    """
    degree_one = (
        edges.groupBy("src")
        .agg(F.min("dst").alias("dst"), count("*").alias("degree"))
        .filter("degree = 1")
    )
    degree_one = stage(degree_one.drop("degree"))

    def mark_forked(nodes: DataFrame, targets: DataFrame) -> DataFrame:
        flags = targets.toDF("src").distinct().withColumn("news", lit(True))
        is_forked = (col("forked") | col("news").isNotNull()).alias("forked")
        return nodes.join(with_shuffle_hint(flags), "src", "left").select(
            "src", "dst", "far", is_forked
        )

    fork_successors = shuffle_skew_join(
        edges, degree_one.select("src"), "src", "left_anti"
    ).select("dst")
    nodes = stage(
        mark_forked(
            degree_one.withColumns({"far": col("dst"), "forked": lit(False)}),
            fork_successors,
        )
    )
    prev_counts = None
    while (
        counts := tuple(nodes.agg(count("far"), count_distinct("far")).first())
    ) not in (prev_counts, (0, 0)):
        pointers = nodes.select(col("src").alias("via"), "far")
        advanced = shuffle_skew_join(
            nodes.withColumnRenamed("far", "via"), pointers, "via", "left"
        )
        nodes, prev_counts = (
            restage(nodes, mark_forked(advanced, nodes.filter("forked").select("far"))),
            counts,
        )
    trees = nodes.filter(~col("forked")).select("src", "dst")
    return stage(
        trees.join(
            with_shuffle_hint(nodes.select(col("far").alias("src")).distinct()),
            "src",
            "left_anti",
        )
    )


def _min_neighbours(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour = col("least")
    return shuffle_skew_join(
        pairs, _min_neighbours(pairs).withColumnRenamed("high", "low"), "low", "left"
    ).select(
        "high",
        coalesce(min_neighbour, "low").alias("low"),
        min_neighbour.isNotNull().alias("moved"),
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_rewired = col("low") != col("least")
    return (
        shuffle_skew_join(pairs, _min_neighbours(pairs), "high")
        .select(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def _trim(edges: DataFrame) -> DataFrame:
    """Drop the edges of source and sink nodes, repeating while each iteration at least halves the edge count."""
    edges = stage(edges)
    edge_count = edges.count()
    while edge_count:
        non_source = shuffle_skew_join(
            edges, edges.select(col("dst").alias("src")).distinct(), "src", "left_semi"
        )
        trimmed = shuffle_skew_join(
            non_source,
            edges.select(col("src").alias("dst")).distinct(),
            "dst",
            "left_semi",
        )
        edges = restage(edges, trimmed)
        edge_count, prev_count = edges.count(), edge_count
        if 2 * edge_count > prev_count:
            break
    return edges


def _keep_edges_reaching_cycles(edges: DataFrame) -> DataFrame:
    """Drop all edges that cannot reach a cycle. Trimming would need one iteration per edge of a long chain."""
    if edges.isEmpty():
        return edges
    edge_rules = edges.select(
        col("src").alias("node"), col("dst").alias("blocker"), lit(1).alias("steps")
    )
    base_rules = edges.select(col("dst").alias("node"), lit(0).alias("steps"))
    acyclic = longest_paths(
        edge_rules.unionByName(base_rules.distinct(), allowMissingColumns=True),
        ["steps"],
    )
    return stage(
        shuffle_skew_join(
            edges, acyclic.select(col("node").alias("dst")), "dst", "left_anti"
        )
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Find the lowest-ranked node ``downstream`` and ``upstream`` of each ``node``, including the node itself."""
    forward = edges.select(
        lit(True).alias("forward"), col("src").alias("node"), col("dst").alias("next")
    )
    backward = edges.select(
        lit(False).alias("forward"), col("dst").alias("node"), col("src").alias("next")
    )
    arcs = forward.unionByName(backward)

    def build_label(node_col: str) -> Column:
        return struct(xxhash64(node_col).alias("rank"), col(node_col).alias("node"))

    endpoints = arcs.unionByName(
        arcs.select("forward", col("next").alias("node")), allowMissingColumns=True
    )
    initial_label = least(
        build_label("node"), F.min(when(col("next").isNotNull(), build_label("next")))
    )
    labels = endpoints.groupBy("forward", "node").agg(
        initial_label.alias("first"), F.min("next").alias("far")
    )
    labels = stage(labels.withColumn("moved", lit(True)))
    while not labels.filter("moved").isEmpty():
        # Read labels from neighbours, the current label's node, and a ``far`` pointer that doubles each iteration.
        shortcuts = labels.select(
            "forward",
            "node",
            posexplode(array("first.node", "far")).alias("is_far", "next"),
        )
        augmented_arcs = arcs.unionByName(shortcuts, allowMissingColumns=True)
        label_lookup = labels.select(
            "forward", col("node").alias("next"), "first", "far"
        )
        candidates = shuffle_skew_join(
            augmented_arcs, label_lookup, ["forward", "next"]
        )
        previous = labels.select(
            "forward", "node", "first", col("first").alias("before")
        )
        labels = restage(
            labels,
            previous.unionByName(candidates, allowMissingColumns=True)
            .groupBy("forward", "node")
            .agg(
                F.min("first").alias("first"),
                F.min(when(col("is_far") == 1, col("far"))).alias("far"),
                (F.min("first") < F.min("before")).alias("moved"),
            ),
        )
    return labels.groupBy("node").agg(
        F.max(when(col("forward"), col("first.node"))).alias("downstream"),
        F.max(when(~col("forward"), col("first.node"))).alias("upstream"),
    )


def _edges_within(edges: DataFrame, nodes: DataFrame, group_key: Column) -> DataFrame:
    """Return the edges whose endpoints are both in ``nodes`` and have the same ``group_key``."""
    for end in ("src", "dst"):
        edges = shuffle_skew_join(
            edges,
            nodes.select(col("node").alias(end), group_key.alias(f"{end}_part")),
            end,
        )
    return edges.filter(col("src_part") == col("dst_part")).select("src", "dst")


def _aggregate_rules(rules: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate to one row per node with its strictest rule per blocker and the number of ``blockers``.

    A node's blocker count never exceeds the larger of its initial count and ``MAX_INLINED_RULES`` squared.
    """
    strictest = (
        rules.repartition("node")
        .groupBy("node", "blocker")
        .agg(*(F.max(m).alias(m) for m in measures))
    )
    return strictest.groupBy("node").agg(
        collect_list(struct("blocker", *measures)).alias("rules"),
        count("blocker").alias("blockers"),
    )


def _inline_rules(
    unresolved: DataFrame, inlinable: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return the rules of ``unresolved`` nodes, substituting ``inlinable`` blockers where the count stays bounded."""
    rules = unresolved.select("node", "blockers", inline("rules"))
    blocker_rules = inlinable.select(
        col("node").alias("blocker"), "rules", col("blockers").alias("their_blockers")
    )
    inlined = transform(
        "rules",
        lambda rule: struct(
            rule["blocker"].alias("blocker"),
            *((rule[m] + col(m)).alias(m) for m in measures),
        ),
    )
    can_inline = (col("their_blockers") <= 1) | (col("blockers") <= MAX_INLINED_RULES)
    replacement = coalesce(
        when(can_inline, inlined), array(struct("blocker", *measures))
    )
    relative = shuffle_skew_join(
        rules.filter(col("blocker").isNotNull()), blocker_rules, "blocker", "left"
    )
    absolute = rules.filter(col("blocker").isNull()).drop("blockers")
    return relative.select("node", inline(replacement)).unionByName(absolute)
