"""Transitive dependency analyses on the issue graph.

An open dependency is a blocking link between two non-closed issues in any project, so traversal stops at closed and
missing issues.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    lit,
    to_date,
    unix_date,
)

from worktally.config import BLOCKED
from worktally.functions.issue import in_state
from worktally.functions.measures import calendar_days, coalesce_zero, seconds_to_hours
from worktally.operators import graph
from worktally.operators.blockers import explode_dependencies
from worktally.operators.issues import (
    issues_in_projects,
    issues_in_state,
    filter_not_closed,
)
from worktally.operators.keyed import (
    distinct_keys,
    with_shuffle_hint,
    shuffle_skew_join,
    top_per_key,
)
from worktally.scratch import stage


def build_dependency_graph(
    issues: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return staged issue nodes with the given columns, and the distinct ``src``, ``dst`` edges between them."""
    nodes = stage(issues.select("CLAVE", "depends_on", *columns))
    links = explode_dependencies(nodes).select(
        col("CLAVE").alias("src"), col("CLAVE_BLOQUEO").alias("dst")
    )
    edges = shuffle_skew_join(
        links, nodes.select(col("CLAVE").alias("dst")), "dst", "left_semi"
    )
    return nodes.drop("depends_on"), edges


def find_transitive_blockers(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the transitive blockers of each blocked issue in ``projects``, with hop count and root-cause flag."""
    nodes, edges = build_dependency_graph(
        filter_not_closed(issues), "SOLUCION", "ESTADO_AGRUPADO"
    )
    blocked = issues_in_projects(issues_in_state(nodes, BLOCKED), projects)
    paths = graph.shortest_paths(edges, blocked.select(col("CLAVE").alias("src")))
    dependent_keys = distinct_keys(
        edges.filter(col("src") != col("dst")), "src"
    ).withColumn("waits", lit(True))
    blockers = nodes.join(with_shuffle_hint(dependent_keys), "CLAVE", "left").select(
        col("CLAVE").alias("dst"),
        col("ESTADO_AGRUPADO").alias("blocker_state"),
        col("waits").isNull().alias("is_root"),
    )
    return shuffle_skew_join(paths, blockers, "dst").select(
        col("src").alias("CLAVE"),
        col("dst").alias("CLAVE_BLOQUEO"),
        "hops",
        "blocker_state",
        "is_root",
    )


def compute_blocker_impact(issues: DataFrame) -> DataFrame:
    """Aggregate each blocker's direct and transitive dependents: issue count, project count and remaining hours."""
    nodes, edges = build_dependency_graph(
        filter_not_closed(issues), "SOLUCION", "remaining_seconds"
    )
    edges = stage(edges.filter(col("src") != col("dst")))
    node_effort = nodes.select(
        col("CLAVE").alias("node"),
        "SOLUCION",
        coalesce_zero("remaining_seconds").alias("seconds"),
    )
    linked_nodes = node_effort.join(
        with_shuffle_hint(
            edges.select(explode(array("src", "dst")).alias("node")).distinct()
        ),
        "node",
    )
    totals = graph.upstream_totals(
        edges,
        linked_nodes.withColumn("issues", lit(1)),
        "SOLUCION",
        ["issues", "seconds"],
    )

    # The totals include the blocker itself, so subtract its own contribution.
    blockers = edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("direct_issues")
    )
    blockers = blockers.join(
        with_shuffle_hint(node_effort.toDF("node", "own_project", "own_seconds")),
        "node",
    )
    dependent_count = col("issues") - (col("SOLUCION") == col("own_project")).cast(
        "int"
    )
    return (
        totals.join(with_shuffle_hint(blockers), "node")
        .groupBy(col("node").alias("CLAVE"), "direct_issues")
        .agg(
            F.sum(dependent_count).alias("waiting_issues"),
            count_if(dependent_count > 0).alias("waiting_projects"),
            seconds_to_hours(F.sum("seconds") - F.max("own_seconds")).alias(
                "waiting_hours"
            ),
            F.max("hops").alias("max_hops"),
        )
    )


def find_dependency_components(issues: DataFrame) -> DataFrame:
    """Return the connected component of each issue, in any state, with a dependency to or from another issue."""
    nodes, edges = build_dependency_graph(issues, "SOLUCION", "ESTADO_AGRUPADO")
    members = graph.connected_components(edges).withColumnsRenamed(
        {"node": "CLAVE", "component": "component_key"}
    )
    components = (
        members.join(with_shuffle_hint(nodes), "CLAVE")
        .groupBy("component_key")
        .agg(
            count("*").alias("component_size"),
            count_distinct("SOLUCION").alias("project_count"),
            count_if(in_state(BLOCKED)).alias("blocked_issues"),
        )
    )
    return shuffle_skew_join(members, components, "component_key").select(
        "CLAVE", *components.columns
    )


def find_dependency_cycles(issues: DataFrame) -> DataFrame:
    """Return issues in open dependency cycles, with the minimum key and size of their strongly connected component."""
    nodes, edges = build_dependency_graph(
        filter_not_closed(issues), "SOLUCION", "ESTADO_AGRUPADO"
    )
    members = stage(
        graph.find_cyclic_components(edges).withColumnRenamed("node", "CLAVE")
    )
    components = members.groupBy("group").agg(
        F.min("CLAVE").alias("cycle_key"), count("*").alias("cycle_size")
    )
    return shuffle_skew_join(
        nodes.join(with_shuffle_hint(members), "CLAVE"), components, "group"
    ).drop("group")


def compute_critical_path(issues: DataFrame) -> DataFrame:
    """Compute each non-closed issue's topological level (``wave``) and the longest path to it in remaining hours.

    An issue that is in a cycle or depends on one is marked ``deadlocked`` and has null for both.
    """
    nodes, edges = build_dependency_graph(
        filter_not_closed(issues), "remaining_seconds"
    )
    constraints = _join_blockers(nodes, edges, "left").select(
        "node",
        "blocker",
        col("blocker").isNotNull().cast("int").alias("wave"),
        coalesce_zero("remaining_seconds").alias("chain_seconds"),
    )
    path_lengths = graph.longest_paths(constraints, ["wave", "chain_seconds"])
    weighted_edges = shuffle_skew_join(
        edges, path_lengths.withColumnRenamed("node", "dst"), "dst"
    )
    critical_blockers = top_per_key(
        weighted_edges, ["src"], [desc("chain_seconds"), asc("dst")], 1, "place"
    ).select(col("src").alias("node"), col("dst").alias("critical_blocker"))
    critical_paths = path_lengths.join(
        with_shuffle_hint(critical_blockers), "node", "left"
    ).withColumnRenamed("node", "CLAVE")
    return nodes.join(with_shuffle_hint(critical_paths), "CLAVE", "left").select(
        "CLAVE",
        col("wave").isNull().alias("deadlocked"),
        "wave",
        seconds_to_hours(col("chain_seconds")).alias("chain_hours"),
        "critical_blocker",
    )


def propagate_delays(issues: DataFrame, today: date) -> DataFrame:
    """Forecast start and end dates for planned, non-closed issues, assuming each starts only after its blockers end."""
    start = greatest(to_date("INICIO"), lit(today))
    end = to_date("FIN")
    planned = (
        filter_not_closed(issues)
        .filter(to_date("INICIO") <= end)
        .withColumns(
            {
                "start": start,
                "end": end,
                "days_left": greatest(calendar_days(start, end), lit(0)),
            }
        )
    )
    nodes, edges = build_dependency_graph(planned, "start", "end", "days_left")
    days_left = col("days_left")
    baseline_ends = nodes.select(
        col("CLAVE").alias("node"), (unix_date("start") + days_left).alias("end_day")
    )
    constraints = _join_blockers(nodes, edges, "inner").select(
        "node", "blocker", (days_left + 1).alias("end_day")
    )
    forecast_ends = graph.longest_paths(
        constraints.unionByName(baseline_ends, allowMissingColumns=True), ["end_day"]
    )

    end_day = col("end_day")
    return nodes.join(
        with_shuffle_hint(forecast_ends.withColumnRenamed("node", "CLAVE")),
        "CLAVE",
        "left",
    ).select(
        "CLAVE",
        end_day.isNull().alias("deadlocked"),
        date_from_unix_date((end_day - days_left).cast("int")).alias("forecast_start"),
        date_from_unix_date(end_day.cast("int")).alias("forecast_end"),
        (end_day - unix_date("end")).alias("slip_days"),
    )


def _join_blockers(nodes: DataFrame, edges: DataFrame, how: str) -> DataFrame:
    blockers = edges.select(col("src").alias("node"), col("dst").alias("blocker"))
    return nodes.withColumnRenamed("CLAVE", "node").join(
        with_shuffle_hint(blockers), "node", how
    )
