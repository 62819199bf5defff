"""Column expressions that derive an issue's project, phase, work code and state."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    upper,
    when,
)

from worktally.config import ACTIVE, BACKLOG, BLOCKED, CLOSED, Vocabulary
from worktally.functions.parsing import empty_to_null

# Matches the work plan step at the start of a description, e.g. "GD-IMP-A1-5.2#...".
WORK_CODE_PATTERN = r"^([A-Za-z0-9]+-[A-Za-z0-9]+-[A-Za-z0-9]+-\d+(?:\.\d+)?)#"


def project_key(issue_key: Column) -> Column:
    """Return the part of the issue key before the first hyphen."""
    return substring_index(issue_key, "-", 1)


def work_code(description: Column) -> Column:
    """Return the description's leading work code in uppercase, or null if there is none."""
    return upper(empty_to_null(regexp_extract(description, WORK_CODE_PATTERN, 1)))


def phase_code(description: Column) -> Column:
    """Return the description's second hyphen-delimited token unchanged, or null if there is no hyphen."""
    return when(
        description.contains("-"),
        substring_index(substring_index(description, "-", 2), "-", -1),
    )


def phase_number(phase: Column, phases: tuple[str, ...]) -> Column:
    """Return the 1-based position of a phase in the rollout, or null if there is no exact match."""
    return nullif(array_position(lit(list(phases)), phase), lit(0)).cast("int")


def site_step_key(site: Column, code: Column) -> Column:
    """Build a composite key from a site and a work plan step. Return null if either is null."""
    return concat(site, lit("_"), code)


def site_id(project: Column, site: Column) -> Column:
    """Build a report row's lookup key by concatenating the project and the site, if present."""
    return concat_ws("", project, site)


def group_status(status: Column, vocabulary: Vocabulary) -> Column:
    """Map a status to its state group. Unknown and null statuses default to in progress."""
    return (
        when(status == vocabulary.backlog_status, BACKLOG)
        .when(status == vocabulary.closed_status, CLOSED)
        .when(status == vocabulary.blocked_status, BLOCKED)
        .otherwise(ACTIVE)
    )


def in_state(*states: str) -> Column:
    """Return whether a cleaned issue is in one of the given state groups."""
    return col("ESTADO_AGRUPADO").isin(*states)
