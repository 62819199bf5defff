"""Transform exported issue rows into the cleaned issue table used by every report."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from worktally.config import CLOSED, Vocabulary
from worktally.functions import issue, links
from worktally.functions.measures import duration_days, seconds_to_hours
from worktally.functions.parsing import parse_number, parse_utc
from worktally.operators.columns import (
    add_missing_columns,
    blanks_to_null,
    normalize_field_values,
)
from worktally.operators.keyed import latest_per_key
from worktally.schemas import FIELD_COLUMNS

# The columns that describe an issue in the register, in report order.
ISSUE_COLUMNS = (
    "SOLUCION",
    "CENTRO",
    "CLAVE",
    "FASE",
    "TITULO",
    "DESCRIPCION",
    "INICIO",
    "FIN",
    "LIMITE",
    "ACTUALIZACION",
    "ESTADO",
    "CLAVE_MCMI",
    "TIPO",
    "SUBTIPO",
    "HBS_ESTIMADAS",
    "HBS_RESTANTES",
    "ESTADO_AGRUPADO",
    "RESPONSABLE_SERVICIO",
    "TIPO_SERVICIO",
    "DIAS",
    "PRIORIDAD",
    "AGRUPADOR",
    "JUSTIFICACION_LIMITE",
)
CLEAN_COLUMNS = (*ISSUE_COLUMNS, "ICLAVE", "CREACION", "RESOLUCION")
TIME_COLUMNS = ("INICIO", "FIN", "LIMITE", "CREACION", "RESOLUCION")

# Maps each hours column to the column that stores the same effort in exact seconds.
SECONDS_COLUMNS = {
    "HBS_ESTIMADAS": "estimated_seconds",
    "HBS_RESTANTES": "remaining_seconds",
}

FLAT_FIELDS = StructType(
    [StructField(name, StringType()) for name in FIELD_COLUMNS.values()]
)


def flatten(export_df: DataFrame) -> DataFrame:
    """Rename typed export columns to their report names and flatten fields to scalars. Other columns pass through."""
    renamed = export_df.withColumnsRenamed({"issue_key": "CLAVE", **FIELD_COLUMNS})
    return blanks_to_null(
        normalize_field_values(renamed, FLAT_FIELDS.names), FLAT_FIELDS.names
    )


def clean(flat_issues: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Parse flat issues into typed columns and derive project, phase, work code, duration, hours and state group.

    ``flat_issues`` has ``CLAVE``, ``issuelinks`` and any of the report's fields, with timestamps as strings and effort
    in seconds. The result has ``CLEAN_COLUMNS`` and these helper columns, which are pruned unless a job uses them:

    - ``estimated_seconds``, ``remaining_seconds``: effort for exact sums.
    - ``is_task``, ``is_milestone``: never null. A milestone is also a task.
    - ``phase_no``: the position of ``FASE`` in the phase order, or null.
    - ``edges``: the links as labelled edges. ``depends_on``: the blocker keys, including duplicates.
    """
    flat_issues = add_missing_columns(flat_issues, FLAT_FIELDS)
    dtypes = dict(flat_issues.dtypes)
    typed, derived = _cleaning_steps(
        vocabulary, tuple(name for name in SECONDS_COLUMNS if dtypes[name] == "string")
    )
    return flat_issues.withColumns(typed).withColumns(derived).drop("issuelinks")


def deduplicate_issues(issues: DataFrame) -> DataFrame:
    """Keep the last fetched row per issue key, without merging fields. Pagination can return an issue twice."""
    return latest_per_key(issues, ["CLAVE"], ["source_pos"])


def project_list(projects: DataFrame) -> DataFrame:
    """Select ``SOLUCION``, ``project_id``, ``project_name`` and the nullable ``category`` from the project catalog."""
    return projects.select(
        col("project_key").alias("SOLUCION"),
        "project_id",
        "project_name",
        col("project_category.name").alias("category"),
    )


def projects_in_category(projects: DataFrame, category: str) -> DataFrame:
    """Return the projects whose category matches exactly."""
    return projects.filter(col("category") == category)


def issues_in_projects(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the issues, changes or comments whose ``SOLUCION`` appears in ``projects``."""
    return df.join(projects.select("SOLUCION"), "SOLUCION", "left_semi")


def issues_in_state(issues: DataFrame, *states: str) -> DataFrame:
    """Return the issues in any of the given state groups."""
    return issues.filter(issue.in_state(*states))


def filter_not_closed(issues: DataFrame) -> DataFrame:
    """Return the issues that are not closed."""
    return issues.filter(~issue.in_state(CLOSED))


@lru_cache
def _cleaning_steps(
    vocabulary: Vocabulary, effort_as_text: tuple[str, ...]
) -> tuple[dict[str, Column], ...]:
    """Build the two projections of :func:`clean`, cached across an application's jobs as they are slow to build."""
    description = col("DESCRIPCION")
    seconds = {
        seconds_col: (
            parse_number(col(name), "decimal(28,9)")
            if name in effort_as_text
            else col(name)
        )
        for name, seconds_col in SECONDS_COLUMNS.items()
    }
    typed = {
        **{name: parse_utc(col(name)) for name in TIME_COLUMNS},
        **seconds,
        "SOLUCION": issue.project_key(col("CLAVE")),
        "FASE": issue.phase_code(description),
        "CLAVE_MCMI": issue.work_code(description),
        "ESTADO_AGRUPADO": issue.group_status(col("ESTADO"), vocabulary),
        "is_task": col("TIPO").eqNullSafe(vocabulary.task_type),
        "edges": links.link_edges(col("issuelinks")),
    }
    derived = {
        **{
            name: seconds_to_hours(col(seconds_col))
            for name, seconds_col in SECONDS_COLUMNS.items()
        },
        "ICLAVE": issue.site_step_key(col("CENTRO"), col("CLAVE_MCMI")),
        "DIAS": duration_days(col("INICIO"), col("FIN")),
        "is_milestone": col("is_task")
        & col("SUBTIPO").eqNullSafe(vocabulary.milestone_subtype),
        "phase_no": issue.phase_number(col("FASE"), vocabulary.phases),
        "depends_on": links.link_targets(col("edges"), vocabulary.blocking_label),
    }
    return typed, derived
