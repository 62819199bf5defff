"""Predict hours for tasks that have no estimate and therefore contribute nothing to the effort report.

Uses ridge regression on log hours, because estimation errors are multiplicative rather than additive.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    when,
)

from worktally.models.training import (
    TEST,
    TRAIN,
    Fitted,
    fit,
    hashed_terms,
    tagged,
    with_role,
    words,
)
from worktally.scratch import stage

REG_PARAM = 0.05

# Clamp predicted log hours so that exp() is finite and non-zero. No real estimate comes near these bounds.
LOG_HOURS_RANGE = (-50.0, 50.0)


def build_examples(issues: DataFrame, test_from: datetime) -> DataFrame:
    """Return tasks with their feature ``terms`` and ``row_role`` (train, test or missing)."""
    has_estimate = col("HBS_ESTIMADAS") > 0
    role = (
        when(has_estimate & (col("CREACION") < lit(test_from)), TRAIN)
        .when(has_estimate, TEST)
        .otherwise("missing")
    )
    tasks = issues.filter("is_task").withColumn(
        "length", floor(2 * log2(col("DIAS") + 1))
    )
    categorical_terms = tagged(
        "CLAVE_MCMI", "phase_no", "SUBTIPO", "TIPO_SERVICIO", "SOLUCION", "length"
    )
    return tasks.select(
        "CLAVE",
        role.alias("row_role"),
        "HBS_ESTIMADAS",
        log("HBS_ESTIMADAS").alias("label"),
        concat(categorical_terms, words(col("TITULO"))).alias("terms"),
    )


def predict(model: PipelineModel | None, tasks: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to the output of :func:`build_examples`; null if ``model`` is None."""
    if model is None:
        return tasks.withColumn("predicted_hours", lit(None).cast("double"))
    low, high = map(lit, LOG_HOURS_RANGE)
    return model.transform(tasks).withColumn(
        "predicted_hours", exp(least(greatest("prediction", low), high))
    )


def fit_estimates(issues: DataFrame, test_from: datetime) -> Fitted:
    """Train on the estimated tasks created before ``test_from``, and predict hours for all other tasks."""
    tasks = stage(build_examples(issues, test_from))
    train_df = with_role(tasks, TRAIN)
    model = fit(
        [hashed_terms(train_df), LinearRegression(regParam=REG_PARAM, solver="l-bfgs")],
        train_df,
    )
    scored_df = predict(model, tasks.filter(col("row_role") != TRAIN))

    median = train_df.agg(percentile_approx("label", 0.5)).first()[0]
    metrics = with_role(scored_df, TEST).agg(
        avg(F.abs(log("predicted_hours") - col("label"))).alias("mean_log_error"),
        avg(F.abs(lit(median).cast("double") - col("label"))).alias(
            "mean_log_error_of_median"
        ),
    )
    predictions = scored_df.select(
        "CLAVE", "row_role", "HBS_ESTIMADAS", "predicted_hours"
    )
    return Fitted(predictions, model, metrics.first().asDict())
