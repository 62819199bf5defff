"""Workload, capacity and throughput metrics by project, channel, owner, site and period."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    grouping,
    grouping_id,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
)

from worktally.config import ACTIVE, BACKLOG, BLOCKED, CLOSED
from worktally.functions.issue import in_state
from worktally.functions.measures import (
    calendar_days,
    elapsed_hours,
    month_label,
    coalesce_zero,
    prorate,
    total,
    total_hours,
)
from worktally.functions.parsing import coerce_numeric, empty_to_null
from worktally.operators import effort
from worktally.operators.issues import issues_in_projects, filter_not_closed
from worktally.operators.keyed import skew_join
from worktally.operators.periods import expand_weeks, sum_overlapping_ranges
from worktally.scratch import stage

logger = logging.getLogger(__name__)

# Relative tolerance for comparing prorated hours with the register, since summing shares adds floating-point error.
RECONCILIATION_TOLERANCE = 1e-9

# A backlog below this many hours is treated as zero, also to absorb floating-point error.
NEGLIGIBLE_HOURS = 1e-6

VALID_MONTH_PATTERN = r"^(?!0000)\d{4}-(0[1-9]|1[0-2])\z"


def build_project_overview(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Return issue counts by state, site count and hours per listed project. Projects without issues get zeros."""
    states = {
        "backlog": BACKLOG,
        "active": ACTIVE,
        "blocked": BLOCKED,
        "closed": CLOSED,
    }
    totals = issues.groupBy("SOLUCION").agg(
        F.count("*").alias("issue_count"),
        *(
            count_if(in_state(state)).alias(f"{name}_issues")
            for name, state in states.items()
        ),
        count_distinct("CENTRO").alias("site_count"),
        total_hours("estimated_seconds").alias("estimated_hours"),
        total_hours(when(~in_state(CLOSED), col("remaining_seconds"))).alias(
            "open_hours"
        ),
    )
    return (
        projects.select("SOLUCION", "project_id", "project_name")
        .join(totals, "SOLUCION", "left")
        .fillna(0)
    )


def roll_up_effort(issues: DataFrame, today: date) -> DataFrame:
    """Aggregate prorated hours and distinct task counts at project-month, project, month and portfolio grain.

    Each task has exactly one first month, so counting first months gives a distinct count without deduplicating keys.
    """
    remaining_hours = col("HBS_RESTANTES_PRORR")
    measures = {
        "estimated_hours": col("HBS_ESTIMADAS_PRORR"),
        "remaining_hours": remaining_hours,
        "blocked_hours": when(in_state(BLOCKED), remaining_hours),
    }
    monthly_effort = effort.aggregate_by_month(
        effort.effort_slices(issues, today),
        ("SOLUCION",),
        F.count("*").alias("touching"),
        count_if(col("month_start") <= col("INICIO_PRORR")).alias("starting"),
        *(F.sum(value).alias(name) for name, value in measures.items()),
    )
    subtotals = monthly_effort.cube("SOLUCION", "MES").agg(
        lit(["project_month", "project", "month", "portfolio"])[
            grouping_id().cast("int")
        ].alias("grain"),
        when(grouping("MES") == 0, F.sum("touching"))
        .otherwise(F.sum("starting"))
        .alias("task_count"),
        *(F.sum(name).alias(name) for name in measures),
    )
    # cube() returns no rows for empty input, so add a placeholder to guarantee a portfolio total.
    placeholder = issues.sparkSession.range(1, numPartitions=1).select(
        lit("portfolio").alias("grain")
    )
    return (
        subtotals.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("grain", "SOLUCION", "MES")
        .agg(*(total(name).alias(name) for name in ("task_count", *measures)))
    )


def reconcile_effort(issues: DataFrame, today: date) -> DataFrame:
    """Compare register hours with reported hours by project, state and first matching exclusion reason, if any."""
    start, end = to_date("INICIO"), to_date("FIN")
    outcome = (
        when(~col("is_task"), "not_task")
        .when(col("is_milestone"), "milestone")
        .when(col("HBS_ESTIMADAS").isNull(), "no_estimate")
        .when(start.isNull() | end.isNull(), "no_dates")
        .when(end < start, "inverted")
        .when(~in_state(CLOSED) & (end < lit(today)), "overdue")
        .when(col("CENTRO").isNull(), "no_site")
        .otherwise("reported")
    )
    labelled = issues.withColumn("outcome", outcome)
    keys = ["SOLUCION", "ESTADO_AGRUPADO", "outcome"]
    registered = labelled.select(*keys, lit(1).alias("issues"), "HBS_ESTIMADAS")
    # Derive reported hours from the report's own slices, independently of the outcome, so mismatches are detectable.
    reported = effort.effort_slices(effort.filter_has_site(labelled), today).select(
        *keys, "HBS_ESTIMADAS_PRORR"
    )
    return (
        registered.unionByName(reported, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("issues").alias("issue_count"),
            total("HBS_ESTIMADAS").alias("register_hours"),
            total("HBS_ESTIMADAS_PRORR").alias("reported_hours"),
        )
    )


def log_mismatch_count(reconciliation: DataFrame) -> int:
    """Log and return the number of rows whose reported hours differ from those expected for their outcome."""
    expected = when(col("outcome") == "reported", col("register_hours")).otherwise(0.0)
    abs_diff = F.abs(col("reported_hours") - expected)
    mismatches = reconciliation.filter(
        abs_diff > RECONCILIATION_TOLERANCE * greatest(F.abs(expected), lit(1.0))
    )
    count, hours = mismatches.agg(F.count("*"), F.sum(abs_diff)).first()
    if count:
        logger.warning(
            "The monthly effort differs from the register in %d groups, by %.6f hours",
            count,
            hours,
        )
    else:
        logger.info("The monthly effort accounts for every hour of the register")
    return count


def compute_capacity_utilisation(
    monthly_effort: DataFrame, project_channels: DataFrame, channel_capacity: DataFrame
) -> DataFrame:
    """Compute each monthly effort row's percentage of channel capacity, and the channel's total utilisation.

    ``monthly_effort`` is read twice, so it should be a stored or staged table.
    """
    channels = _resolve_project_channels(project_channels)
    capacities = _aggregate_channel_capacity(channel_capacity)
    demand = monthly_effort.groupBy("SOLUCION", "MES").agg(
        F.sum("TOTAL_HBS_RESTANTES").alias("project_hours")
    )
    # After aggregating across sites, each channel has one row per project and month.
    channel_hours = F.sum("project_hours").over(
        Window.partitionBy("CODIGO_CANAL", "MES")
    )
    utilisation = (
        demand.join(channels, "SOLUCION")
        .join(capacities, ["CODIGO_CANAL", "MES"], "left")
        .withColumn("channel_pct", try_divide(100 * channel_hours, "HBS_CAPACIDAD"))
    )
    return skew_join(monthly_effort, utilisation, ["SOLUCION", "MES"], "left").select(
        *effort.SITE_MONTH_KEY,
        "TOTAL_HBS_RESTANTES",
        "CODIGO_CANAL",
        "HBS_CAPACIDAD",
        try_divide(100 * col("TOTAL_HBS_RESTANTES"), "HBS_CAPACIDAD").alias(
            "HBS_RESTANTES_PCT"
        ),
        "channel_pct",
    )


def compute_capacity_carryover(
    issues: DataFrame,
    projects: DataFrame,
    project_channels: DataFrame,
    channel_capacity: DataFrame,
    today: date,
) -> DataFrame:
    """Carry over-capacity hours forward for each channel of ``projects``, from this month to its last month of data.

    The first month includes the remaining hours of overdue tasks, and unused capacity does not roll over. The
    backlog is therefore the running balance minus the lesser of its running minimum and 0.
    """
    channel = "CODIGO_CANAL"
    month = col("month")
    this_month = lit(today.replace(day=1))
    channels = issues_in_projects(
        _resolve_project_channels(project_channels), projects
    ).dropna()
    planned = effort.effort_slices(filter_not_closed(issues), today).groupBy(
        "SOLUCION", col("month_start").alias("month")
    )
    overdue = (
        filter_not_closed(issues)
        .filter(col("is_task") & (to_date("FIN") < lit(today)))
        .groupBy("SOLUCION")
    )
    demand = _union_by_name(
        planned.agg(F.sum("HBS_RESTANTES_PRORR").alias("planned")),
        overdue.agg(
            this_month.alias("month"), total_hours("remaining_seconds").alias("overdue")
        ),
    )
    capacity = _aggregate_channel_capacity(channel_capacity).join(
        channels, channel, "left_semi"
    )
    capacity = capacity.withColumn(
        "month",
        when(col("MES").rlike(VALID_MONTH_PATTERN), col("MES").try_cast("date")),
    )
    first_months = channels.withColumn("month", this_month)
    combined = stage(
        _union_by_name(
            first_months,
            demand.join(channels, "SOLUCION"),
            capacity.filter(month >= this_month),
        )
    )

    # Fill gaps with a date spine and aggregate to one row per channel and month.
    spine = combined.groupBy(channel).agg(
        sequence(this_month, F.max(month), expr("INTERVAL 1 MONTH")).alias("month")
    )
    aliases = {
        "overdue": "overdue",
        "planned": "planned_hours",
        "HBS_CAPACIDAD": "capacity_hours",
    }
    monthly = _union_by_name(
        combined, spine.withColumn("month", explode(month))
    ).groupBy(channel, "month")
    monthly = monthly.agg(
        *(total(source).alias(name) for source, name in aliases.items())
    )
    overdue_hours, planned_hours, capacity_hours = (
        col(name).cast("decimal(34,12)") for name in aliases.values()
    )
    channel_window = Window.partitionBy(channel).orderBy(month)
    balance = col("balance")
    backlog = (balance - least(F.min(balance).over(channel_window), lit(0))).cast(
        "double"
    )
    return (
        monthly.withColumn(
            "balance",
            F.sum(overdue_hours + planned_hours - capacity_hours).over(channel_window),
        )
        .withColumn(
            "carried_out", when(backlog >= NEGLIGIBLE_HOURS, backlog).otherwise(0.0)
        )
        .withColumn(
            "carried_in",
            coalesce_zero(lag("carried_out").over(channel_window)) + col("overdue"),
        )
        .withColumn("MES", month_label(month))
        .select(
            channel,
            "MES",
            "carried_in",
            "planned_hours",
            "capacity_hours",
            "carried_out",
        )
    )


def compute_weekly_throughput(issues: DataFrame) -> DataFrame:
    """Count created, resolved and open issues per project and week, from its first week to the latest week overall.

    Only closed issues count as resolved. Issues with no creation time are excluded, as are closed issues whose
    resolution time is missing or earlier than their creation time.
    """
    created = col("CREACION")
    resolved = when(in_state(CLOSED), col("RESOLUCION"))
    week = col("week_start")
    valid_issues = issues.filter(
        when(in_state(CLOSED), resolved >= created).otherwise(created.isNotNull())
    )
    events = valid_issues.select(
        "SOLUCION",
        (elapsed_hours(created, resolved) / 24).alias("lead_days"),
        posexplode(array_compact(array(created, resolved))).alias("resolves", "at"),
    )
    is_resolution = col("resolves") == 1
    weekly = stage(
        events.groupBy("SOLUCION", trunc("at", "week").alias("week_start")).agg(
            count_if(~is_resolution).alias("created_issues"),
            count_if(is_resolution).alias("resolved_issues"),
            avg(when(is_resolution, col("lead_days"))).alias("mean_lead_days"),
        )
    )
    last_week = date_from_unix_date(
        lit(weekly.agg(unix_date(F.max(week))).first()[0]).cast("int")
    )
    spine = weekly.groupBy("SOLUCION").agg(
        sequence(F.min(week), last_week, expr("INTERVAL 7 DAYS")).alias("weeks")
    )
    spine = spine.select("SOLUCION", explode("weeks").alias("week_start"))
    count_columns = ["created_issues", "resolved_issues"]
    open_count = F.sum(col(count_columns[0]) - col(count_columns[1])).over(
        Window.partitionBy("SOLUCION").orderBy(week)
    )
    filled = spine.join(weekly, spine.columns, "left").fillna(0, count_columns)
    return filled.select(
        *spine.columns,
        *count_columns,
        open_count.alias("open_issues"),
        "mean_lead_days",
    )


def compute_owner_weekly_load(issues: DataFrame, today: date) -> DataFrame:
    """Sum remaining hours per owner and week, prorating each open task evenly over its remaining days."""
    task_weeks = expand_weeks(
        effort.effort_windows(filter_not_closed(issues), today),
        "INICIO_PRORR",
        "FIN_PRORR",
    )
    return task_weeks.groupBy("RESPONSABLE_SERVICIO", "week_start").agg(
        F.count("*").alias("task_count"),
        count_distinct("SOLUCION").alias("project_count"),
        total(
            prorate(col("HBS_RESTANTES"), col("days_in_period"), effort.window_days())
        ).alias("remaining_hours"),
    )


def compute_site_peak_concurrency(issues: DataFrame, today: date) -> DataFrame:
    """Compute each site's peak daily task count across projects, its first peak day and its total days at peak."""
    windows = effort.effort_windows(effort.filter_has_site(issues), today).withColumn(
        "until", date_add("FIN_PRORR", 1)
    )
    intervals = sum_overlapping_ranges(
        windows, ["CENTRO"], "INICIO_PRORR", "until", {"active": lit(1)}
    )
    interval_days = calendar_days(col("INICIO_PRORR"), col("until"))
    is_peak = col("active") == col("peak")
    return (
        intervals.withColumn("peak", F.max("active").over(Window.partitionBy("CENTRO")))
        .groupBy("CENTRO")
        .agg(
            F.sum("opened").alias("task_count"),
            F.max("peak").alias("peak_tasks"),
            F.min(when(is_peak, col("INICIO_PRORR"))).alias("first_peak_day"),
            F.sum(when(is_peak, interval_days)).alias("peak_days"),
            F.sum(when(col("active") > 0, interval_days)).alias("busy_days"),
        )
    )


def _resolve_project_channels(project_channels: DataFrame) -> DataFrame:
    """Map each project to its staffing channel, taking the first in code-point order if the sheet lists several."""
    return project_channels.groupBy(col("solucion").alias("SOLUCION")).agg(
        F.min(empty_to_null(col("codigo_canal"))).alias("CODIGO_CANAL")
    )


def _aggregate_channel_capacity(channel_capacity: DataFrame) -> DataFrame:
    return channel_capacity.groupBy(
        col("codigo_canal").alias("CODIGO_CANAL"), col("mes").alias("MES")
    ).agg(
        F.sum(coerce_numeric(col("hbs_capacidad"), "decimal(38,18)"))
        .cast("double")
        .alias("HBS_CAPACIDAD")
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
