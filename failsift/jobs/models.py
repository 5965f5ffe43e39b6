"""Model training jobs that write predictions and evaluation metrics to a new run folder."""

import dataclasses
import json
import logging

from pyspark.sql import DataFrame

from failsift.learning import causes, risk
from failsift.sources.files import HadoopFiles
from failsift.sources.workspace import materialize, new_run_id, save_table

log = logging.getLogger(__name__)


def classify_causes(executions: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Train the cause model, score every failure with a message, and report held-out accuracy.

    To score new failures without retraining, load ``<output>/run=<id>/model`` with
    ``PipelineModel.load`` and pass it to ``predict_causes``.
    """
    run_path = f"{output}/run={new_run_id()}"
    failures = materialize(causes.labelled_failures(executions, labels))
    model = causes.train_cause_model(failures)
    if model is not None:
        model.save(f"{run_path}/model")
    scored = causes.predict_causes(model, failures).drop("signatures")
    predictions = save_table(scored, f"{run_path}/predictions")
    _write_quality_metrics(
        predictions, run_path, causes.held_out_accuracy(predictions).first().asDict()
    )
    return predictions


def forecast_failures(executions: DataFrame, output: str) -> DataFrame:
    """Predict failure risk for recent verdicts from earlier ones, and write evaluation metrics."""
    run_path = f"{output}/run={new_run_id()}"
    predictions = save_table(
        risk.next_failure_risk(executions), f"{run_path}/predictions"
    )
    _write_quality_metrics(
        predictions, run_path, dataclasses.asdict(risk.evaluate_risk(predictions))
    )
    return predictions.drop("base_rate")


def _write_quality_metrics(
    predictions: DataFrame, run_path: str, metrics: dict
) -> None:
    log.info("held-out quality of %s: %s", run_path, metrics)
    HadoopFiles(predictions.sparkSession).create(
        f"{run_path}/quality.json", json.dumps(metrics) + "\n"
    )
