"""Aggregate effort and progress by site and rollout phase."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from worktally.config import BLOCKED, CLOSED
from worktally.functions.issue import in_state, site_id
from worktally.functions.measures import (
    SECONDS_PER_HOUR,
    calendar_days,
    total,
    truncate_divide,
)
from worktally.functions.parsing import coerce_numeric
from worktally.operators.crosstab import conditional_sums
from worktally.operators.effort import SITE_KEY
from worktally.operators.issues import SECONDS_COLUMNS

# The suffixes of the matrix columns for available, blocked and closed work.
AVAILABLE, HELD, DONE = "DISP", "BLK", "CERR"
BUCKETS = (AVAILABLE, HELD, DONE)

# The cleaned issue columns required to compute the phase matrix.
MATRIX_INPUTS = (*SITE_KEY, "FASE", "ESTADO_AGRUPADO", "estimated_seconds", "is_task")


def matrix_cells(phases: Sequence[str]) -> list[str]:
    """Return the names of the matrix's hour columns, in report order."""
    return [f"{phase}_{bucket}" for bucket in BUCKETS for phase in phases]


def task_buckets(issues: DataFrame) -> DataFrame:
    """Filter to tasks, including milestones, and assign each a ``bucket``: available, blocked or closed."""
    bucket = (
        when(in_state(BLOCKED), HELD).when(in_state(CLOSED), DONE).otherwise(AVAILABLE)
    )
    return issues.filter("is_task").withColumn("bucket", bucket)


def phased_tasks(issues: DataFrame) -> DataFrame:
    """Return the tasks with a non-null site and phase, including unrecognized phases."""
    return issues.filter(
        col("is_task") & col("CENTRO").isNotNull() & col("FASE").isNotNull()
    )


def matrix_totals(
    issues: DataFrame, phases: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compute the untruncated matrix totals for each site: estimated seconds per cell and ``available_tasks``.

    All columns are exact sums, so an issue can be retracted by aggregating it with a ``weight`` of -1.
    """
    tasks = task_buckets(phased_tasks(issues)).withColumn(
        "cell", concat_ws("_", "FASE", "bucket")
    )
    return tasks.groupBy(*SITE_KEY).agg(
        total(when(col("bucket") == AVAILABLE, weight)).alias("available_tasks"),
        *conditional_sums(
            "cell", matrix_cells(phases), col("estimated_seconds") * weight
        ),
    )


def merge_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two :func:`matrix_totals` results by site."""
    aggregates = [
        F.sum(name).alias(name) for name in left.columns if name not in SITE_KEY
    ]
    return left.unionByName(right).groupBy(*SITE_KEY).agg(*aggregates)


def matrix_from_totals(totals: DataFrame, phases: Sequence[str]) -> DataFrame:
    """Build the published matrix, truncated to whole hours, for sites with at least one available task."""
    return totals.filter(col("available_tasks") > 0).select(
        site_id(col("SOLUCION"), col("CENTRO")).alias("ID"),
        *SITE_KEY,
        *(
            truncate_divide(col(cell), SECONDS_PER_HOUR).alias(cell)
            for cell in matrix_cells(phases)
        ),
    )


def phase_matrix(issues: DataFrame, phases: Sequence[str]) -> DataFrame:
    """Compute the estimated hours available, blocked and closed in each phase, per project and site."""
    return matrix_from_totals(matrix_totals(issues, phases), phases)


def pivot_by_phase(
    issues: DataFrame,
    measures: Sequence[str],
    phases: Sequence[str],
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Pivot tasks to one row per key and ``measure``, with one sum per phase, truncated toward zero.

    A measure is any numeric or string column; null and non-numeric values are treated as 0.
    """
    aggregates, row_structs = [], []
    for index, name in enumerate(measures):
        amount, divisor = _exact_measure(issues, name)
        aggregates += conditional_sums("FASE", phases, amount, f"_{index}")
        # Round to six decimals before truncating, so that fractions such as 1/3 + 1/3 + 1/3 sum to 1.
        cells = [
            truncate_divide(F.round(f"{phase}_{index}", 6), divisor).alias(phase)
            for phase in phases
        ]
        row_structs.append(struct(lit(name).alias("measure"), *cells))
    return (
        phased_tasks(issues)
        .groupBy(*keys)
        .agg(*aggregates)
        .select(*keys, inline(array(*row_structs)))
    )


def phase_timeline(issues: DataFrame) -> DataFrame:
    """Compute each phase's dates, progress and gap from the previous phase per site, and flag the current phase."""
    is_closed = in_state(CLOSED)
    estimate = col("estimated_seconds")
    per_phase = (
        phased_tasks(issues)
        .filter(col("phase_no").isNotNull())
        .groupBy(*SITE_KEY, "FASE", "phase_no")
        .agg(
            count("*").alias("task_count"),
            count_if(is_closed).alias("closed_tasks"),
            try_divide(
                total(when(is_closed, estimate)).cast("double"), total(estimate)
            ).alias("closed_share"),
            to_date(F.min("INICIO")).alias("first_day"),
            to_date(F.max("FIN")).alias("last_day"),
        )
    )
    # Window partitions stay small: a site has one row per phase, regardless of its task count.
    window = Window.partitionBy(*SITE_KEY).orderBy("phase_no")
    first_open_phase = F.min(
        when(col("closed_tasks") < col("task_count"), col("phase_no"))
    ).over(window)
    return per_phase.withColumns(
        {
            "gap_days": calendar_days(lag("last_day").over(window), col("first_day")),
            "is_current": col("phase_no").eqNullSafe(first_open_phase),
        }
    )


def _exact_measure(issues: DataFrame, measure: str) -> tuple[Column, int]:
    """Return the measure as an exact numeric type, and the divisor that converts it back to its original unit."""
    if SECONDS_COLUMNS.get(measure) in issues.columns:
        return col(SECONDS_COLUMNS[measure]), SECONDS_PER_HOUR
    data_type = issues.schema[measure].dataType
    if isinstance(data_type, IntegralType):
        return col(measure), 1
    return coerce_numeric(col(measure), "decimal(30,12)", data_type), 1
