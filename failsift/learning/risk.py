"""Failure risk prediction for a test's next execution, based on its history.

The model is a logistic regression on a few low-cardinality features. The number of combinations is
bounded, so training rows are pre-aggregated and each iteration reads only the counts.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    make_dt_interval,
    right,
    try_divide,
    when,
)

from failsift.analytics.verdicts import verdicts
from failsift.functions.status import FAILED, UNSTABLE, has_status
from failsift.operators import running
from failsift.operators.counts import TEST_KEYS
from failsift.operators.joins import salted_join
from failsift.sources.workspace import materialize, new_folder

_FEATURES = ["last_three", "retry_after", "test_odds", "agent_odds"]
_TEST_TIME_KEYS = (*TEST_KEYS, "finished_at")


@dataclass(frozen=True)
class RiskMetrics:
    """Evaluation metrics on held-out verdicts. Undefined metrics are ``None``.

    ``error_ratio`` is the mean squared error relative to always predicting the training base rate.
    """

    verdicts: int
    area_under_roc: float | None
    error_ratio: float | None


def next_failure_risk(executions: DataFrame, test_days: int = 14) -> DataFrame:
    """Predict ``risk`` for each verdict in the last ``test_days`` days, training on earlier ones.

    A prediction uses only the row's attempt and agent, and verdicts that finished strictly earlier.
    Each row also includes ``base_rate``, the failure rate in the training set.
    """
    df = verdicts(executions).select(
        "row_id", *_TEST_TIME_KEYS, "attempt", "agent", "is_failing"
    )
    cutoff = df.agg(F.max("finished_at") - make_dt_interval(lit(test_days))).scalar()
    df = df.withColumn("is_training", col("finished_at") <= cutoff)
    examples = materialize(_with_features(df, _histories(executions)))
    train_df = _count_outcomes(examples.filter("is_training"), *_FEATURES)
    (failure_rate,) = train_df.agg(
        F.sum(col("label") * col("count")) / F.sum("count")
    ).first()
    base_rate = lit(0.5 if failure_rate is None else failure_rate)

    test_df = examples.filter(~col("is_training"))
    risk = base_rate
    if failure_rate is not None and 0 < failure_rate < 1:
        test_df = _fit(train_df).transform(test_df)
        risk = vector_to_array(col("probability"))[1]
    return test_df.select(
        "row_id",
        *TEST_KEYS,
        "is_failing",
        risk.alias("risk"),
        base_rate.alias("base_rate"),
    )


def evaluate_risk(predictions: DataFrame) -> RiskMetrics:
    """Evaluate the predictions from ``next_failure_risk`` against the actual outcomes."""
    label, count = col("label"), col("count")
    outcomes = _count_outcomes(predictions, "risk", "base_rate")

    def sum_squared_error(column: str) -> Column:
        return F.sum((col(column) - label) ** 2 * count)

    total, has_both_labels, error_ratio = outcomes.agg(
        coalesce(F.sum(count), lit(0)),
        F.min(label) < F.max(label),
        try_divide(sum_squared_error("risk"), sum_squared_error("base_rate")),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count"
    )
    return RiskMetrics(
        total, evaluator.evaluate(outcomes) if has_both_labels else None, error_ratio
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    """Fit the model, then save and reload it to drop its training summary.

    The summary references the session, which is not serializable once it has observed any query.
    """
    stages = [
        FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=4096),
        LogisticRegression(weightCol="count", regParam=1e-3, maxIter=15),
    ]
    model_path = new_folder(train_df.sparkSession, "model")
    Pipeline(stages=stages).fit(train_df).save(model_path)
    return PipelineModel.load(model_path)


def _count_outcomes(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows by ``keys`` and binary ``label``, sorted so downstream sums are deterministic."""
    label = col("is_failing").cast("double").alias("label")
    return materialize(df.groupBy(*keys, label).count().orderBy(*keys, "label"))


def _histories(executions: DataFrame) -> DataFrame:
    """Compute point-in-time features per test and finish time from strictly earlier verdicts.

    Verdicts with the same timestamp, such as re-sent ones, are aggregated first to prevent leakage.
    """
    severity = when(has_status(FAILED), 2).when(has_status(UNSTABLE), 1).otherwise(0)
    per_timestamp = materialize(
        verdicts(executions)
        .groupBy(*_TEST_TIME_KEYS)
        .agg(
            F.count("*").alias("verdicts"),
            count_if("is_failing").alias("failing"),
            F.max(severity).cast("string").alias("worst"),
        )
    )
    return running.with_running_aggregates(
        per_timestamp,
        TEST_KEYS,
        ["finished_at"],
        earlier_verdicts=running.total(col("verdicts")),
        earlier_failing=running.total(col("failing")),
        last_three=running.concat_last_n(col("worst"), 3),
    )


def _with_features(df: DataFrame, histories: DataFrame) -> DataFrame:
    agent_odds = (
        df.filter("is_training")
        .groupBy("agent")
        .agg(_log_odds(count_if("is_failing"), F.count("*"), 40).alias("agent_odds"))
    )
    attempt = least(greatest("attempt", lit(1)), lit(3))
    with_agent_odds = salted_join(df, materialize(agent_odds), ["agent"], "left")
    return salted_join(with_agent_odds, histories, _TEST_TIME_KEYS).select(
        "row_id",
        *TEST_KEYS,
        "is_failing",
        "is_training",
        "last_three",
        concat_ws(",", attempt, right("last_three", lit(1))).alias("retry_after"),
        _log_odds(col("earlier_failing"), col("earlier_verdicts"), 4).alias(
            "test_odds"
        ),
        coalesce("agent_odds", _log_odds(lit(0), lit(0), 1)).alias("agent_odds"),
    )


def _log_odds(failures: Column, total: Column, prior_weight: int) -> Column:
    """Return the log odds of failure, smoothed with a 25% prior and floored to steps of 0.25."""
    failure_rate = (failures + prior_weight / 4) / (total + prior_weight)
    return floor(log(failure_rate / (1 - failure_rate)) * 4) / 4
