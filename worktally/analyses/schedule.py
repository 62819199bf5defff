"""Analyses of overdue tasks, deadline and milestone risk, and schedule conflicts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    to_date,
    when,
)

from worktally.config import BLOCKED, CLOSED
from worktally.functions.issue import in_state
from worktally.functions.measures import (
    age_in_days,
    calendar_days,
    inclusive_days,
    coalesce_zero,
    seconds_to_hours,
    total_hours,
)
from worktally.operators.blockers import resolve_blockers
from worktally.operators.effort import SITE_KEY
from worktally.operators.issues import filter_not_closed
from worktally.operators.keyed import skew_join
from worktally.operators.ordered import with_running_aggregates


def find_overdue_tasks(issues: DataFrame, today: date) -> DataFrame:
    """Find unclosed tasks past their planned end date, ranked within each project with the most overdue first."""
    columns = [
        "CLAVE",
        *SITE_KEY,
        "RESPONSABLE_SERVICIO",
        "ESTADO_AGRUPADO",
        "FIN",
        "HBS_RESTANTES",
    ]
    overdue = (
        filter_not_closed(issues)
        .filter(col("is_task") & (to_date("FIN") < lit(today)))
        .select(
            *columns,
            to_date("FIN").alias("due"),
            coalesce_zero("remaining_seconds").alias("seconds"),
        )
    )
    ranked = with_running_aggregates(
        overdue,
        ["SOLUCION"],
        ["due", "CLAVE"],
        sums={"tasks_before": lit(1), "seconds_before": col("seconds")},
    )
    return ranked.select(
        *columns,
        age_in_days(col("due"), today).alias("days_overdue"),
        (col("tasks_before") + 1).alias("project_rank"),
        seconds_to_hours(col("seconds_before") + col("seconds")).alias("running_hours"),
    )


def assess_deadline_risk(issues: DataFrame, today: date) -> DataFrame:
    """Compute slack in days and a deadline status (such as met, missed or at risk) for each issue with a deadline."""
    is_closed = in_state(CLOSED)
    finish = col("finish_day")
    slack = col("slack_days")
    deadline_status = (
        when(~is_closed & (to_date("LIMITE") < lit(today)), "breached")
        .when(finish.isNull(), "unknown")
        .when(is_closed, when(slack < 0, "missed").otherwise("met"))
        .otherwise(when(slack < 0, "at_risk").otherwise("on_track"))
    )
    finish_day = to_date(when(is_closed, col("RESOLUCION")).otherwise(col("FIN")))
    return (
        issues.filter(col("LIMITE").isNotNull())
        .withColumns(
            {
                "finish_day": finish_day,
                "slack_days": calendar_days(finish_day, col("LIMITE")),
            }
        )
        .select(
            "CLAVE",
            *SITE_KEY,
            "LIMITE",
            "JUSTIFICACION_LIMITE",
            finish,
            slack,
            deadline_status.alias("verdict"),
        )
    )


def compute_milestone_status(issues: DataFrame) -> DataFrame:
    """Summarize the open work in each milestone's site and phase, and flag whether it ends after the milestone."""
    phase_keys = [*SITE_KEY, "FASE"]
    open_work = (
        filter_not_closed(issues)
        .filter(col("is_task") & ~col("is_milestone"))
        .groupBy(*phase_keys)
        .agg(
            count("*").alias("open_tasks"),
            count_if(in_state(BLOCKED)).alias("blocked_tasks"),
            total_hours("remaining_seconds").alias("open_hours"),
            F.max("FIN").alias("latest_end"),
        )
    )
    return skew_join(
        issues.filter("is_milestone"), open_work, phase_keys, "left"
    ).select(
        "CLAVE",
        *phase_keys,
        "ESTADO_AGRUPADO",
        "FIN",
        *(
            coalesce_zero(name).alias(name)
            for name in ("open_tasks", "blocked_tasks", "open_hours")
        ),
        "latest_end",
        coalesce(to_date("latest_end") > to_date("FIN"), lit(False)).alias("at_risk"),
    )


def find_schedule_conflicts(
    portfolio: DataFrame, issues: DataFrame, today: date
) -> DataFrame:
    """Find unclosed issues starting on or before an unclosed blocker's end date, clamping past dates to ``today``."""
    start = col("start_day")
    blocker_end = col("blocker_end_day")
    return (
        resolve_blockers(
            filter_not_closed(portfolio).dropna(subset="INICIO"),
            filter_not_closed(issues).dropna(subset="FIN"),
        )
        .filter(col("CLAVE") != col("CLAVE_BLOQUEO"))
        .select(
            "CLAVE",
            "CLAVE_BLOQUEO",
            "SOLUCION",
            greatest(to_date("INICIO"), lit(today)).alias("start_day"),
            greatest(to_date("blocker_end"), lit(today)).alias("blocker_end_day"),
        )
        .filter(start <= blocker_end)
        .withColumn("days_to_move", inclusive_days(start, blocker_end))
    )
