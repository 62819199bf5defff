"""Predict the probability that an open task finishes after its planned end date.

Uses logistic regression on features known at planning time. Status, resolution, last update and remaining
hours are excluded to avoid target leakage.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    to_date,
    try_divide,
    when,
)

from worktally.config import CLOSED
from worktally.functions.issue import in_state
from worktally.models.training import TEST, TRAIN, Fitted, fit, tagged, with_role
from worktally.operators.keyed import null_safe_skew_join
from worktally.scratch import stage

CATEGORICAL_FEATURES = ("TIPO_SERVICIO", "phase_no", "PRIORIDAD")

# Regularisation acts as a prior of about this many tasks: it stabilises small training sets and fades on large ones.
PRIOR_TASKS = 2.0

# Round scores to this many decimals to bound the size of the histogram used for ROC AUC.
SCORE_DECIMALS = 5


def build_examples(issues: DataFrame, test_from: datetime) -> DataFrame:
    """Return tasks that have a planned end date, with their feature ``terms`` and ``row_role`` (train, test or open)."""
    is_closed = in_state(CLOSED)
    resolved_at = col("RESOLUCION")
    return issues.filter(
        col("is_task") & col("FIN").isNotNull() & (~is_closed | resolved_at.isNotNull())
    ).select(
        "CLAVE",
        when(~is_closed, "open")
        .when(resolved_at < lit(test_from), TRAIN)
        .otherwise(TEST)
        .alias("row_role"),
        when(is_closed, to_date(resolved_at) > to_date("FIN")).alias("finished_late"),
        "TIPO_SERVICIO",
        tagged(*CATEGORICAL_FEATURES).alias("terms"),
    )


def predict(model: PipelineModel | None, tasks: DataFrame) -> DataFrame:
    """Add ``late_probability`` to the output of :func:`build_examples`; null if ``model`` is None."""
    if model is None:
        return tasks.withColumn("late_probability", lit(None).cast("double"))
    return model.transform(tasks).withColumn(
        "late_probability", vector_to_array(col("probability"))[1]
    )


def fit_lateness(issues: DataFrame, test_from: datetime) -> Fitted:
    """Train on the tasks resolved before ``test_from``, and score those closed later or still open.

    The baseline scores each task with its service's late rate in the training set.
    """
    tasks = stage(build_examples(issues, test_from))
    label = col("finished_late").cast("double")
    # Aggregate identical examples into one weighted row, so the optimiser iterates over a small table.
    train_df = stage(
        with_role(tasks, TRAIN)
        .groupBy("TIPO_SERVICIO", "terms", label.alias("label"))
        .count()
    )
    late_rate = F.sum(col("label") * col("count")) / F.sum("count")
    train_count, overall_late_rate = train_df.agg(F.sum("count"), late_rate).first()

    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_TASKS / (train_count or 1),
        standardization=False,
    )
    model = fit(
        [CountVectorizer(inputCol="terms", outputCol="features"), regression], train_df
    )
    scored_df = predict(model, tasks.filter(col("row_role") != TRAIN))

    service_rates = train_df.groupBy("TIPO_SERVICIO").agg(late_rate.alias("share"))
    test_scores = null_safe_skew_join(
        with_role(scored_df, TEST), service_rates, ["TIPO_SERVICIO"], "left"
    ).select(
        "finished_late",
        col("late_probability").alias("area_under_roc"),
        coalesce("share", lit(overall_late_rate)).alias(
            "area_under_roc_of_service_share"
        ),
    )
    metrics = compute_roc_auc(test_scores, "finished_late")
    return Fitted(
        scored_df.select("CLAVE", "row_role", "finished_late", "late_probability"),
        model,
        metrics,
    )


def compute_roc_auc(df: DataFrame, label_col: str) -> dict[str, float | None]:
    """Compute ROC AUC against the boolean ``label_col`` for every other column, each holding scores from 0 to 1."""
    score_cols = [name for name in df.columns if name != label_col]
    histogram = (
        df.unpivot(label_col, score_cols, "scorer", "score")
        .groupBy("scorer", F.round("score", SCORE_DECIMALS).alias("score"))
        .agg(
            count_if(label_col).cast("double").alias("hits"),
            count_if(~col(label_col)).alias("misses"),
        )
    )
    negatives_below = (
        F.sum("misses").over(Window.partitionBy("scorer").orderBy("score"))
        - col("misses") / 2
    )
    auc_df = (
        histogram.withColumn("wins", col("hits") * negatives_below)
        .groupBy("scorer")
        .agg(try_divide(F.sum("wins"), F.sum("hits") * F.sum("misses")))
    )
    return dict.fromkeys(score_cols) | dict(auc_df.collect())
