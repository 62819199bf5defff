"""Join issues to the issues they depend on."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    count,
    date_trunc,
    explode,
    explode_outer,
    inline,
)

from worktally.config import BLOCKED
from worktally.functions.measures import age_in_days
from worktally.operators.comments import (
    COMMENT_COLUMNS,
    comments_for_keys,
    filter_recent_or_invalid,
    stage_and_warn,
)
from worktally.operators.issues import issues_in_state
from worktally.operators.keyed import skew_join, filter_by_issue_keys
from worktally.operators.relations import filter_edges_by_label

# The columns of the blocker report, in report order.
BLOCKER_COLUMNS = (
    "SOLUCION",
    "CLAVE",
    "ESTADO",
    "PRIORIDAD",
    "CLAVE_BLOQUEO",
    "TITULO_BLOQUEO",
    "DESCRIPCION_BLOQUEO",
    "INICIO_BLOQUEO",
    "CENTRO",
    "HBS_RESTANTES",
    "RESPONSABLE_BLOQUEO",
    "SERVICIO_BLOQUEO",
    "DIAS",
)

# The columns of the dependency register. The first four describe the link and its source issue.
DEPENDENCY_COLUMNS = (
    "CLAVE_ORIGEN",
    "edge_pos",
    "SOLUCION",
    "ESTADO_AGRUPADO",
    "CLAVE_BLOQUEO",
    "TITULO_BLOQUEO",
    "DESCRIPCION_BLOQUEO",
    "INICIO_BLOQUEO",
    "ACTUALIZACION_BLOQUEO",
    "RESPONSABLE_BLOQUEO",
    "SERVICIO_BLOQUEO",
)

# Maps issue column names to their names on the blocker side of a join.
BLOCKER_RENAMES = {
    "CLAVE": "CLAVE_BLOQUEO",
    "TITULO": "TITULO_BLOQUEO",
    "DESCRIPCION": "DESCRIPCION_BLOQUEO",
    "RESPONSABLE_SERVICIO": "RESPONSABLE_BLOQUEO",
    "TIPO_SERVICIO": "SERVICIO_BLOQUEO",
    "SOLUCION": "blocking_project",
    "ESTADO_AGRUPADO": "blocker_state",
    "CREACION": "blocker_created",
    "FIN": "blocker_end",
}

# The cleaned issue columns that the report reads from either the blocked issue or its blocker.
BLOCKER_INPUTS = (
    *BLOCKER_RENAMES,
    "ESTADO",
    "PRIORIDAD",
    "CENTRO",
    "HBS_RESTANTES",
    "depends_on",
)


def as_blockers(issues: DataFrame) -> DataFrame:
    """Select the columns in ``BLOCKER_RENAMES`` and rename them to their blocker equivalents."""
    return issues.select(*BLOCKER_RENAMES).withColumnsRenamed(BLOCKER_RENAMES)


def with_blocker_age(df: DataFrame, today: date) -> DataFrame:
    """Set ``INICIO_BLOQUEO`` to the blocker's creation time truncated to the day, and ``DIAS`` to its age in days."""
    created_at = col("blocker_created")
    return df.withColumns(
        {
            "INICIO_BLOQUEO": date_trunc("day", created_at),
            "DIAS": age_in_days(created_at, today),
        }
    )


def explode_dependencies(dependent_issues: DataFrame) -> DataFrame:
    """Return one row per issue and distinct dependency key (``CLAVE_BLOQUEO``), even if the blocker does not exist."""
    return dependent_issues.withColumn(
        "CLAVE_BLOQUEO", explode(array_distinct("depends_on"))
    )


def resolve_blockers(
    dependent_issues: DataFrame, issues: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply :func:`explode_dependencies` to ``dependent_issues`` and join the blocker columns from ``issues``."""
    return skew_join(
        explode_dependencies(dependent_issues),
        as_blockers(issues),
        "CLAVE_BLOQUEO",
        how,
    )


def blocked_pairs(portfolio: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the distinct pairs of blocked portfolio issues and their existing blockers."""
    return resolve_blockers(issues_in_state(portfolio, BLOCKED), issues)


def lookup_blockers(portfolio: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the issues, in any project or state, that a blocked portfolio issue depends on."""
    return filter_by_issue_keys(
        issues,
        explode_dependencies(issues_in_state(portfolio, BLOCKED)),
        "CLAVE_BLOQUEO",
    )


def count_blocked_per_blocker(portfolio: DataFrame, issues: DataFrame) -> DataFrame:
    """Return one row per existing blocker, with its columns and its ``blocked_issues`` count."""
    dependencies = explode_dependencies(issues_in_state(portfolio, BLOCKED))
    blocked_counts = dependencies.groupBy("CLAVE_BLOQUEO").agg(
        count("*").alias("blocked_issues")
    )
    return blocked_counts.join(as_blockers(issues), "CLAVE_BLOQUEO")


def dependency_links(
    dependent_issues: DataFrame, issues: DataFrame, blocking_label: str
) -> DataFrame:
    """Return blocking links from ``dependent_issues`` to ``issues``, keeping duplicates, each with its ``edge_pos``."""
    links = filter_edges_by_label(
        dependent_issues.select(
            "CLAVE", "SOLUCION", "ESTADO_AGRUPADO", inline("edges")
        ),
        blocking_label,
    )
    renames = BLOCKER_RENAMES | {"ACTUALIZACION": "ACTUALIZACION_BLOQUEO"}
    blockers = issues.select(*renames).withColumnsRenamed(renames)
    joined_df = skew_join(
        links.withColumnRenamed("CLAVE_DESTINO", "CLAVE_BLOQUEO"),
        blockers,
        "CLAVE_BLOQUEO",
    )
    return joined_df.withColumn("INICIO_BLOQUEO", date_trunc("day", "blocker_created"))


def with_blockers(dependent_issues: DataFrame, issues: DataFrame) -> DataFrame:
    """Return one row per link to an existing blocker. Issues with no match get one row with null blocker columns."""
    links = dependent_issues.withColumn("linked_key", explode_outer("depends_on"))
    blockers = as_blockers(issues).withColumn("linked_key", col("CLAVE_BLOQUEO"))
    # Window partitions stay small: each holds one issue's links, exploded from a single row.
    row_number = F.row_number().over(
        Window.partitionBy("CLAVE").orderBy(asc_nulls_last("CLAVE_BLOQUEO"))
    )
    return (
        skew_join(links, blockers, "linked_key", "left")
        .withColumn("place", row_number)
        .filter(col("CLAVE_BLOQUEO").isNotNull() | (col("place") == 1))
        .drop("linked_key", "place")
    )


def blocker_report(portfolio: DataFrame, issues: DataFrame, today: date) -> DataFrame:
    """Report the blockers of each blocked portfolio issue. Blockers are looked up in ``issues`` regardless of state.

    ``HBS_RESTANTES`` belongs to the blocked issue and repeats for each of its links, so it must not be summed.
    """
    joined_df = with_blockers(issues_in_state(portfolio, BLOCKED), issues)
    return with_blocker_age(joined_df, today).select(*BLOCKER_COLUMNS)


def blocker_comments(
    portfolio: DataFrame, issues: DataFrame, comments: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return comments since ``cutoff`` on the blockers of blocked portfolio issues. Warn about invalid timestamps."""
    matched_comments = comments_for_keys(
        filter_recent_or_invalid(comments, cutoff), lookup_blockers(portfolio, issues)
    )
    is_invalid = col("FECHA_COMENTARIO").isNull()
    matched_comments = stage_and_warn(
        matched_comments.select("comment_id", *COMMENT_COLUMNS).distinct(),
        is_invalid.cast("int"),
    )
    return matched_comments.filter(~is_invalid).select(*COMMENT_COLUMNS)
