"""Predict the phase of tasks whose description does not specify one, using Naive Bayes on title tokens."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from worktally.models.training import (
    TEST,
    TRAIN,
    Fitted,
    fit,
    hashed_terms,
    with_role,
    words,
)
from worktally.scratch import stage

# Most feature hash buckets are empty, so keep the additive smoothing pseudocount small.
SMOOTHING = 0.05


def build_examples(issues: DataFrame, test_from: datetime) -> DataFrame:
    """Return tasks with their title ``terms`` and ``row_role`` (train, test or missing)."""
    has_phase = col("phase_no").isNotNull()
    role = (
        when(has_phase & (col("CREACION") < lit(test_from)), TRAIN)
        .when(has_phase, TEST)
        .otherwise("missing")
    )
    return issues.filter("is_task").select(
        "CLAVE",
        role.alias("row_role"),
        when(has_phase, col("FASE")).alias("known_phase"),
        words(col("TITULO")).alias("terms"),
    )


def predict(model: PipelineModel | None, tasks: DataFrame) -> DataFrame:
    """Add ``predicted_phase``, a training label, to the output of :func:`build_examples`; null if ``model`` is None."""
    if model is None:
        return tasks.withColumn("predicted_phase", lit(None).cast("string"))
    indexer, hasher, classifier = model.stages
    phase = lit(list(indexer.labels))[col("prediction").cast("int")]
    return classifier.transform(hasher.transform(tasks)).withColumn(
        "predicted_phase", phase
    )


def fit_phases(issues: DataFrame, test_from: datetime) -> Fitted:
    """Train on the tasks with a known phase created before ``test_from``, and predict a phase for all others."""
    tasks = stage(build_examples(issues, test_from))
    train_df = with_role(tasks, TRAIN)
    stages = [
        StringIndexer(
            inputCol="known_phase", outputCol="label", stringOrderType="alphabetAsc"
        ),
        hashed_terms(train_df),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    model = fit(stages, train_df)
    scored_df = predict(model, tasks.filter(col("row_role") != TRAIN))
    is_correct = (col("predicted_phase") == col("known_phase")).cast("double")
    metrics = (
        with_role(scored_df, TEST)
        .agg(avg(is_correct).alias("accuracy"))
        .first()
        .asDict()
    )
    return Fitted(
        scored_df.select("CLAVE", "row_role", "known_phase", "predicted_phase"),
        model,
        metrics,
    )
