"""Transform issue links into edge lists and text summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, size

from worktally.functions import links


def extract_relations(issues: DataFrame) -> DataFrame:
    """Return one directed, labelled edge per populated link side, keeping duplicate, dangling and self links."""
    return issues.select(col("CLAVE").alias("CLAVE_ORIGEN"), inline("edges"))


def filter_edges_by_label(edges: DataFrame, label: str) -> DataFrame:
    """Return the edges that match ``label`` exactly, regardless of link direction."""
    return edges.filter(col("RELACION") == label)


def relation_targets(issues: DataFrame) -> DataFrame:
    """Return one row per issue and label, with the target keys concatenated in link order."""
    return issues.select("CLAVE", inline(links.targets_by_label(col("edges"))))


def attach_relations(issues: DataFrame) -> DataFrame:
    """Add ``RELACIONES``: the issue's links formatted as a single line, or null if it has none."""
    return issues.withColumn("RELACIONES", links.format_relations(col("edges")))


def relation_summary(issues: DataFrame) -> DataFrame:
    """Return ``CLAVE`` and ``RELACIONES`` for issues with at least one link."""
    return attach_relations(issues.filter(size("edges") > 0)).select(
        "CLAVE", "RELACIONES"
    )
