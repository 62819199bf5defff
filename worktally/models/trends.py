"""Closed-form statistics: a linear trend of closed hours, and survival curves for blockers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    desc,
    lit,
    months_between,
    posexplode,
    product,
    to_date,
    when,
)

from worktally.config import CLOSED
from worktally.functions.issue import in_state
from worktally.functions.measures import calendar_days, month_label, total
from worktally.operators.blockers import explode_dependencies
from worktally.operators.effort import effort_slices
from worktally.operators.keyed import filter_by_issue_keys

# A forecast below this is negative or rounding noise, and is reported as 0.
NEGLIGIBLE_HOURS = 1e-6


def forecast_closed_effort(
    issues: DataFrame, today: date, history_months: int, horizon_months: int
) -> DataFrame:
    """Forecast each project's closed hours with a least-squares trend, alongside the planned hours of open tasks.

    The trend is fitted to the last ``history_months`` full months, counting months without closed hours as 0, and
    extrapolated for ``horizon_months`` months starting with the current one.
    """
    if history_months < 2 or horizon_months < 1:
        raise ValueError(
            "A forecast needs at least two months of history and one month to forecast"
        )
    current_month = lit(today.replace(day=1))
    month_offset = col("month")
    hours = col("HBS_ESTIMADAS_PRORR")
    closed_hours = when(
        in_state(CLOSED) & month_offset.between(-history_months, -1), hours
    )
    # Offsets are evenly spaced, so their mean and sum of squared deviations are constants and empty months need no rows.
    mean_offset = -(history_months + 1) / 2
    sum_of_squares = history_months * (history_months**2 - 1) / 12
    trends = (
        effort_slices(issues, today)
        .withColumn("month", months_between("month_start", current_month).cast("int"))
        .groupBy("SOLUCION")
        .agg(
            (total(closed_hours) / history_months).alias("history_mean_hours"),
            (total(closed_hours * (month_offset - mean_offset)) / sum_of_squares).alias(
                "slope"
            ),
            array(
                *(
                    total(when(~in_state(CLOSED) & (month_offset == n), hours))
                    for n in range(horizon_months)
                )
            ).alias("plan"),
        )
    )
    forecast = col("history_mean_hours") + col("slope") * (month_offset - mean_offset)
    return trends.select(
        "*", posexplode("plan").alias("month", "planned_hours")
    ).select(
        "SOLUCION",
        month_label(add_months(current_month, month_offset)).alias("MES"),
        "history_mean_hours",
        when(forecast >= NEGLIGIBLE_HOURS, forecast)
        .otherwise(0.0)
        .alias("forecast_hours"),
        "planned_hours",
    )


def estimate_survival_curves(issues: DataFrame, today: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate, per service, of the share of blockers still unresolved at each age."""
    is_closed = in_state(CLOSED)
    observed_until = when(is_closed, to_date("RESOLUCION")).otherwise(lit(today))
    counts_by_age = (
        filter_by_issue_keys(issues, explode_dependencies(issues), "CLAVE_BLOQUEO")
        .withColumn("age_days", calendar_days(col("CREACION"), observed_until))
        .filter(col("age_days") >= 0)
        .groupBy("TIPO_SERVICIO", "age_days")
        .agg(count("*").alias("subjects"), count_if(is_closed).alias("resolved_count"))
    )
    # Window partitions stay small: a service has one row per age in days, regardless of its number of blockers.
    service_window = Window.partitionBy("TIPO_SERVICIO")
    survival_probability = product(1 - col("resolved_count") / col("at_risk")).over(
        service_window.orderBy("age_days")
    )
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("subjects").over(service_window.orderBy(desc("age_days")))
        )
        .filter(col("resolved_count") > 0)
        .select(
            "TIPO_SERVICIO",
            "age_days",
            "at_risk",
            "resolved_count",
            survival_probability.alias("still_open_share"),
        )
    )
