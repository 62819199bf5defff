"""Column expressions over an issue's links. The link array is stored in the issue's row, so no shuffle is needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    sort_array,
    struct,
    transform,
)

from worktally.functions.parsing import empty_to_null

LINK_SIDES = ("inward", "outward")


def link_edges(links: Column) -> Column:
    """Convert links to an ordered array of ``(edge_pos, RELACION, CLAVE_DESTINO)`` edges.

    Each link direction with both a key and a label produces an edge. Every link reserves two positions, inward first,
    whether or not they are populated.
    """

    def build_edges(link: Column, index: Column) -> Column:
        return array(
            *(
                struct(
                    (index * len(LINK_SIDES) + offset).alias("edge_pos"),
                    link["type"][direction].alias("RELACION"),
                    link[f"{direction}_issue"]["key"].alias("CLAVE_DESTINO"),
                )
                for offset, direction in enumerate(LINK_SIDES)
            )
        )

    return F.filter(
        flatten(transform(links, build_edges)),
        lambda edge: edge["RELACION"].isNotNull() & edge["CLAVE_DESTINO"].isNotNull(),
    )


def link_targets(edges: Column, label: Column | str) -> Column:
    """Return the target keys of edges that match ``label`` exactly, preserving order and duplicates."""
    return F.filter(edges, lambda edge: edge["RELACION"] == label)["CLAVE_DESTINO"]


def targets_by_label(edges: Column) -> Column:
    """Group edges into an array of ``(RELACION, targets)`` sorted by label, with comma-separated targets."""
    return transform(
        sort_array(array_distinct(edges["RELACION"])),
        lambda label: struct(
            label.alias("RELACION"),
            array_join(link_targets(edges, label), ", ").alias("targets"),
        ),
    )


def format_relations(edges: Column) -> Column:
    """All edges in one line, such as ``Depende de: B-1, A-2; relacionada con: A-1``; null without edges."""
    parts = transform(
        targets_by_label(edges),
        lambda group: concat_ws(": ", group["RELACION"], group["targets"]),
    )
    return empty_to_null(array_join(parts, "; "))
