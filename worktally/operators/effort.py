"""Prorate task hours across calendar months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, to_date, when

from worktally.config import CLOSED, STATES
from worktally.functions.issue import in_state, site_id
from worktally.functions.measures import inclusive_days, month_label, prorate, total
from worktally.operators.crosstab import row_total, conditional_sums
from worktally.operators.periods import expand_months

SITE_KEY = ("SOLUCION", "CENTRO")
SITE_MONTH_KEY = (*SITE_KEY, "MES")
ESTIMATED_SUFFIX = "_EST"

# The cleaned issue columns needed to compute monthly effort.
EFFORT_INPUTS = (
    *SITE_KEY,
    "ESTADO_AGRUPADO",
    "INICIO",
    "FIN",
    "HBS_ESTIMADAS",
    "HBS_RESTANTES",
    "is_task",
    "is_milestone",
)

SLICE_COLUMNS = (
    "CLAVE",
    "MES",
    "SOLUCION",
    "CENTRO",
    "ESTADO_AGRUPADO",
    "INICIO_PRORR",
    "FIN_PRORR",
    "DIAS_TOTALES",
    "DIAS_EN_MES",
    "HBS_ESTIMADAS_PRORR",
    "HBS_RESTANTES_PRORR",
)


def schedulable_tasks(issues: DataFrame) -> DataFrame:
    """Return the non-milestone tasks that have a start date, an end date and an estimate."""
    return issues.filter(col("is_task") & ~col("is_milestone")).filter(
        col("INICIO").isNotNull()
        & col("FIN").isNotNull()
        & col("HBS_ESTIMADAS").isNotNull()
    )


def with_effort_window(tasks: DataFrame, today: date) -> DataFrame:
    """Add ``INICIO_PRORR`` and ``FIN_PRORR``, the first and last day of each task's proration window.

    Closed tasks keep their planned dates. All others start no earlier than ``today``, as their work is still pending.
    """
    start = to_date("INICIO")
    return tasks.withColumns(
        {
            "INICIO_PRORR": when(in_state(CLOSED), start).otherwise(
                greatest(start, lit(today))
            ),
            "FIN_PRORR": to_date("FIN"),
        }
    )


def effort_windows(issues: DataFrame, today: date) -> DataFrame:
    """Return schedulable tasks with their windows, dropping empty windows (inverted dates, or open and overdue)."""
    return with_effort_window(schedulable_tasks(issues), today).filter(
        col("INICIO_PRORR") <= col("FIN_PRORR")
    )


def window_days() -> Column:
    """Return the number of days in a task's proration window, including both ends."""
    return inclusive_days(col("INICIO_PRORR"), col("FIN_PRORR"))


def effort_slices(issues: DataFrame, today: date) -> DataFrame:
    """Return one row per task and month of its window, with the hours prorated to that month.

    Keeps the task's columns and adds ``month_start`` and the rest of ``SLICE_COLUMNS``.
    """
    task_months = expand_months(
        effort_windows(issues, today), "INICIO_PRORR", "FIN_PRORR"
    )
    days_in_period = col("days_in_period")
    total_days = window_days()
    return task_months.withColumns(
        {
            "MES": month_label(col("month_start")),
            "DIAS_TOTALES": total_days,
            "DIAS_EN_MES": days_in_period,
            "HBS_ESTIMADAS_PRORR": prorate(
                col("HBS_ESTIMADAS"), days_in_period, total_days
            ),
            "HBS_RESTANTES_PRORR": prorate(
                col("HBS_RESTANTES"), days_in_period, total_days
            ),
        }
    )


def aggregate_by_month(
    slices: DataFrame, keys: tuple[str, ...], *aggregates: Column
) -> DataFrame:
    """Aggregate slices by ``keys`` and ``MES``. The month label is formatted once per group rather than per slice."""
    totals = slices.groupBy(*keys, col("month_start").alias("MES")).agg(*aggregates)
    return totals.withColumn("MES", month_label(col("MES")))


def effort_by_state(slices: DataFrame) -> DataFrame:
    """Sum both prorated measures by project, site, month and state, giving the monthly report in long format."""
    measures = [
        total(name).alias(name)
        for name in ("HBS_ESTIMADAS_PRORR", "HBS_RESTANTES_PRORR")
    ]
    return aggregate_by_month(slices, (*SITE_KEY, "ESTADO_AGRUPADO"), *measures)


def pivot_by_state(slices: DataFrame, measure: str) -> DataFrame:
    """Sum ``measure`` by project, site and month, with a zero-filled column for each state."""
    return aggregate_by_month(slices, SITE_KEY, *_sums_by_state(measure))


def monthly_effort(
    issues: DataFrame, today: date, keep_null_site: bool = False
) -> DataFrame:
    """Return remaining and estimated hours per project, site and month, pivoted by state.

    Tasks with a null site are dropped unless ``keep_null_site`` is set, which groups them as one extra site per project.
    """
    slices = effort_slices(issues if keep_null_site else filter_has_site(issues), today)
    totals = aggregate_by_month(
        slices,
        SITE_KEY,
        *_sums_by_state("HBS_RESTANTES_PRORR"),
        *_sums_by_state("HBS_ESTIMADAS_PRORR", ESTIMATED_SUFFIX),
    )
    return totals.select(
        site_id(col("SOLUCION"), col("CENTRO")).alias("ID"),
        *SITE_MONTH_KEY,
        *STATES,
        row_total(STATES).alias("TOTAL_HBS_RESTANTES"),
        *(state + ESTIMATED_SUFFIX for state in STATES),
    )


def find_affected_sites(changes: DataFrame, today: date) -> DataFrame:
    """Return the projects and sites whose monthly effort is affected by removed (``sign`` -1) or added (1) rows."""
    effort_cols = [
        *SITE_KEY,
        "ESTADO_AGRUPADO",
        "INICIO_PRORR",
        "FIN_PRORR",
        "HBS_ESTIMADAS",
        "HBS_RESTANTES",
    ]
    net_changes = (
        effort_windows(filter_has_site(changes), today)
        .groupBy(*effort_cols)
        .agg(F.sum("sign").alias("net"))
    )
    return net_changes.filter(col("net") != 0).select(*SITE_KEY).distinct()


def filter_has_site(issues: DataFrame) -> DataFrame:
    """Return the issues with a non-null site."""
    return issues.filter(col("CENTRO").isNotNull())


def _sums_by_state(measure: str, suffix: str = "") -> list[Column]:
    return conditional_sums("ESTADO_AGRUPADO", STATES, col(measure), suffix)
