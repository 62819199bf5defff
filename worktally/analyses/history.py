"""Change history and point-in-time analyses of the portfolio since the full export."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from worktally.config import BLOCKED
from worktally.functions.issue import in_state, project_key
from worktally.functions.measures import (
    calendar_days,
    elapsed_hours,
    seconds_to_hours,
    total,
)
from worktally.operators import effort, versions
from worktally.operators.comments import written_since
from worktally.operators.keyed import latest_per_key
from worktally.operators.ordered import with_running_aggregates
from worktally.operators.periods import sum_overlapping_ranges
from worktally.operators.versions import VERSION_ORDER

# The columns whose changes are reported, in report order.
TRACKED_COLUMNS = (
    "ESTADO",
    "CENTRO",
    "RESPONSABLE_SERVICIO",
    "INICIO",
    "FIN",
    "LIMITE",
    "HBS_ESTIMADAS",
    "HBS_RESTANTES",
)

END_OF_DAY = timedelta(days=1) - timedelta.resolution


def diff_issue_register(issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Return issues added, removed or changed in a tracked column by ``updates``. Reverted changes are excluded."""
    row_image = struct("ESTADO_AGRUPADO", *TRACKED_COLUMNS)
    before, after = col("before"), col("after")
    latest_updates = latest_per_key(updates, ["CLAVE"], VERSION_ORDER).withColumn(
        "after", when(~col("is_deleted"), row_image)
    )
    changed_columns = concat_ws(
        ", ",
        *(
            when(~before[name].eqNullSafe(after[name]), name)
            for name in TRACKED_COLUMNS
        ),
    )
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        latest_updates.join(
            issues.select("CLAVE", row_image.alias("before")), "CLAVE", "left"
        )
        .filter(~before.eqNullSafe(after))
        .select(
            "CLAVE",
            "SOLUCION",
            change_kind.alias("change_kind"),
            when(change_kind == "changed", changed_columns).alias("changed_columns"),
            before["ESTADO_AGRUPADO"].alias("state_before"),
            after["ESTADO_AGRUPADO"].alias("state_after"),
            calendar_days(before["FIN"], after["FIN"]).alias("end_shift_days"),
        )
    )


def build_state_history(issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one validity interval per issue and run of consecutive versions in one state."""
    lagged_versions = versions.with_previous_state(
        versions.state_versions(issues, updates)
    )
    flagged = lagged_versions.select(
        "CLAVE",
        *VERSION_ORDER,
        "state",
        (~col("state").eqNullSafe(col("state_before"))).alias("opens"),
    )
    is_start = col("opens")
    changed_at = col("changed_at")
    numbered = with_running_aggregates(
        flagged, ["CLAVE"], VERSION_ORDER, sums={"spells_before": is_start.cast("int")}
    )

    # A version that starts an interval also ends the previous one, so include it in both groups.
    current_interval = col("spells_before") + is_start.cast("int")
    interval_numbers = sequence(greatest("spells_before", lit(1)), current_interval)
    in_interval = col("spell_no") == current_interval
    return (
        numbered.withColumn("spell_no", explode(interval_numbers.cast("array<int>")))
        .groupBy("CLAVE", "spell_no")
        .agg(
            F.max(when(in_interval, col("state"))).alias("state"),
            F.max(when(in_interval & is_start, changed_at)).alias("valid_from"),
            F.max(when(~in_interval, changed_at)).alias("valid_to"),
            count_if(in_interval).alias("version_count"),
        )
        .withColumn("hours_in_state", elapsed_hours(col("valid_from"), col("valid_to")))
    )


def detect_block_transitions(state_versions: DataFrame) -> DataFrame:
    """Return the updates that moved an issue into or out of the blocked state."""
    is_blocked = col("state") == BLOCKED
    return (
        versions.with_previous_state(state_versions)
        .filter(
            col("update_id").isNotNull()
            & (is_blocked != col("state_before").eqNullSafe(BLOCKED))
        )
        .select(
            "update_id",
            "CLAVE",
            project_key(col("CLAVE")).alias("SOLUCION"),
            "changed_at",
            when(is_blocked, "blocked").otherwise("released").alias("alert"),
            "state_before",
            col("state").alias("state_after"),
        )
    )


def compute_daily_burndown(
    issues: DataFrame, updates: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute issue counts and remaining hours per project and state as of the end of each day."""
    group_keys = ["SOLUCION", "ESTADO_AGRUPADO"]
    snapshot_versions = versions.daily_snapshot_versions(
        issues,
        updates,
        [*group_keys, "remaining_seconds"],
        first_day,
        last_day,
        END_OF_DAY,
    )
    measures = {"issue_count": lit(1), "seconds": col("remaining_seconds")}
    return (
        sum_overlapping_ranges(
            snapshot_versions, group_keys, "from_day", "until_day", measures
        )
        .filter(col("issue_count") > 0)
        .select(
            explode(sequence("from_day", date_sub("until_day", 1))).alias("report_day"),
            *group_keys,
            "issue_count",
            seconds_to_hours(col("seconds")).alias("remaining_hours"),
        )
    )


def compute_effort_as_of(snapshot_versions: DataFrame, day: date) -> DataFrame:
    """Compute monthly effort per project as of ``day`` from the output of ``daily_snapshot_versions``."""
    tasks = effort.filter_has_site(snapshot_versions).filter(
        (col("from_day") <= lit(day)) & (col("until_day") > lit(day))
    )
    remaining_hours = col("HBS_RESTANTES_PRORR")
    return effort.aggregate_by_month(
        effort.effort_slices(tasks, day),
        ("SOLUCION",),
        total(remaining_hours).alias("remaining_hours"),
        total(when(in_state(BLOCKED), remaining_hours)).alias("blocked_hours"),
        total("HBS_ESTIMADAS_PRORR").alias("estimated_hours"),
    )


def count_comments_by_state(
    issues: DataFrame, updates: DataFrame, comments: DataFrame, since: datetime
) -> DataFrame:
    """Count comments, issues and authors by project and the issue's state at the time of the comment.

    Performs an as-of join by unioning versions and comments into one timeline per issue and forward-filling the
    state, so each comment matches at most one version.
    """
    state_events = versions.state_versions(issues, updates).select(
        "CLAVE",
        col("changed_at").alias("at"),
        "update_id",
        col("state").alias("new_state"),
    )
    comment_events = written_since(comments, since).select(
        "CLAVE", col("FECHA_COMENTARIO").alias("at"), "comment_id", "login"
    )
    timeline = state_events.unionByName(
        comment_events.distinct(), allowMissingColumns=True
    )
    # Versions have a null comment_id, so they sort before comments with the same timestamp.
    forward_filled = with_running_aggregates(
        timeline,
        ["CLAVE"],
        ["at", "comment_id", "update_id"],
        lasts={"state": col("new_state")},
    )
    return (
        forward_filled.dropna(subset="comment_id")
        .groupBy(
            project_key(col("CLAVE")).alias("SOLUCION"),
            coalesce("state", lit("UNKNOWN")).alias("state"),
        )
        .agg(
            count("*").alias("comment_count"),
            count_distinct("CLAVE").alias("issue_count"),
            count_distinct("login").alias("author_count"),
        )
    )
