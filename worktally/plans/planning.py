"""Rollout planning jobs: totals, capacity, workload and delays."""

from pyspark.sql import DataFrame, SparkSession

from worktally.analyses import schedule, sketches, workload
from worktally.config import DEFAULT_SETTINGS, Settings
from worktally.operators import effort, phases
from worktally.operators.issues import project_list, projects_in_category
from worktally.scratch import stage
from worktally.tracker import Tracker


def project_overview(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per portfolio project, summarising its sites, issues by state and hours."""
    tracker = Tracker(spark, folder, settings)
    projects = projects_in_category(
        project_list(tracker.export.table("projects")), settings.category
    )
    return workload.build_project_overview(tracker.portfolio, projects)


def effort_rollup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate prorated effort by project and month, with subtotals for each and a grand total."""
    return workload.roll_up_effort(
        Tracker(spark, folder, settings).portfolio, settings.today
    )


def capacity_utilisation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each site's remaining monthly hours with the capacity of the channel that staffs its project."""
    tracker = Tracker(spark, folder, settings)
    monthly = effort.monthly_effort(tracker.portfolio, settings.today).select(
        *effort.SITE_MONTH_KEY, "TOTAL_HBS_RESTANTES"
    )
    return workload.compute_capacity_utilisation(
        stage(monthly),
        tracker.export.catalog("project_channels"),
        tracker.export.catalog("channel_capacity"),
    )


def capacity_carryover(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Carry forward the hours that exceed each channel's capacity, including overdue work, until its backlog clears."""
    tracker = Tracker(spark, folder, settings)
    lookups = tracker.export.catalog("project_channels"), tracker.export.catalog(
        "channel_capacity"
    )
    return workload.compute_capacity_carryover(
        tracker.portfolio, tracker.portfolio_projects, *lookups, settings.today
    )


def weekly_throughput(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count issues created and resolved per project and week, with the open backlog and resolution time."""
    return workload.compute_weekly_throughput(
        Tracker(spark, folder, settings).portfolio
    )


def owner_weekly_load(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute remaining hours per owner and week, to show who is overloaded and when."""
    return workload.compute_owner_weekly_load(
        Tracker(spark, folder, settings).portfolio, settings.today
    )


def site_peak_concurrency(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each site's peak number of concurrent tasks across all projects, and when the peak occurs."""
    return workload.compute_site_peak_concurrency(
        Tracker(spark, folder, settings).portfolio, settings.today
    )


def overdue_work(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each project's unclosed tasks that are past their planned end, which the monthly effort report omits."""
    return schedule.find_overdue_tasks(
        Tracker(spark, folder, settings).portfolio, settings.today
    )


def deadline_risk(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assess whether each deadline was met, has been breached or is at risk under the current plan."""
    return schedule.assess_deadline_risk(
        Tracker(spark, folder, settings).portfolio, settings.today
    )


def milestone_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the open work for each milestone and whether it is scheduled to finish late."""
    return schedule.compute_milestone_status(Tracker(spark, folder, settings).portfolio)


def phase_timeline(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each site's rollout timeline by phase: dates, progress, overlap and the current phase."""
    return phases.phase_timeline(Tracker(spark, folder, settings).portfolio)


def approx_duration_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate quantiles of duration and estimated hours per phase, as baselines for planning new sites."""
    return sketches.estimate_duration_quantiles(
        Tracker(spark, folder, settings).portfolio, ["DIAS", "HBS_ESTIMADAS"]
    )
