"""Failure cause classification, trained on manual triage labels.

The model is naive Bayes over the hashed words of a failure's signatures. It trains in a single
aggregation, is robust to label noise, and has a fixed size regardless of vocabulary size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    lit,
    make_dt_interval,
    size,
    struct,
    transform,
    when,
)

from failsift.functions.text import word_set
from failsift.operators.events import count_messages, is_reportable, with_signatures
from failsift.operators.joins import salted_join

_NUM_FEATURES = 1 << 14
_SMOOTHING = 0.1


def labelled_failures(
    executions: DataFrame, labels: DataFrame, test_days: int = 14
) -> DataFrame:
    """Return each failure that has a message, with its ``signatures``, label and ``data_split``.

    Each failure gets its latest label with a non-null cause. Labels from the last ``test_days``
    days of labelling are held out as ``test``; the other splits are ``train`` and ``unlabelled``.
    """
    latest = F.max(struct("labelled_at", "label_id", "cause")).alias("label")
    latest_labels = (
        labels.filter(col("cause").isNotNull()).groupBy("row_id").agg(latest)
    )
    cutoff = labels.agg(
        F.max("labelled_at") - make_dt_interval(lit(test_days))
    ).scalar()
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(col("label.labelled_at") > cutoff, "test")
        .otherwise("train")
    )
    failures = executions.filter(is_reportable() & (count_messages(executions) > 0))
    return (
        with_signatures(failures)
        .join(latest_labels, "row_id", "left")
        .withColumns({"data_split": split, "labelled_cause": col("label.cause")})
        .select("row_id", "signatures", "data_split", "labelled_cause")
    )


def train_cause_model(failures: DataFrame) -> PipelineModel | None:
    """Fit a model on the ``train`` split of ``labelled_failures``; return ``None`` if empty."""
    train_df = failures.filter(col("data_split") == "train")
    if train_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="_cause", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="_terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    examples = train_df.select(
        col("labelled_cause").alias("_cause"), _terms().alias("_terms")
    )
    return Pipeline(stages=stages).fit(examples)


def predict_causes(model: PipelineModel | None, failures: DataFrame) -> DataFrame:
    """Add ``predicted_cause`` and ``confidence`` to a DataFrame with a ``signatures`` column."""
    # There are far fewer distinct signature combinations than failures, so score each only once.
    scored = failures.select("signatures").distinct()
    cause = confidence = lit(None)
    if model is not None:
        indexer, *scoring_stages = model.stages
        scored = PipelineModel(scoring_stages).transform(
            scored.withColumn("_terms", _terms())
        )
        cause = get(lit(list(indexer.labels)), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    predictions = scored.select(
        "signatures",
        cause.cast("string").alias("predicted_cause"),
        confidence.cast("double").alias("confidence"),
    )
    return salted_join(failures, predictions, ["signatures"])


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with ``test`` accuracy for the model and the ``train`` majority class."""
    split = col("data_split")
    cause = col("labelled_cause")
    train_causes = predictions.filter(split == "train").groupBy(cause).count()
    majority_class = (
        train_causes.orderBy(desc("count"), cause).limit(1).select(cause).scalar()
    )
    return predictions.filter(split == "test").agg(
        count("*").alias("test_rows"),
        avg((cause == col("predicted_cause")).cast("int")).alias("accuracy"),
        avg((cause == majority_class).cast("int")).alias("baseline_accuracy"),
    )


def _terms() -> Column:
    """Extract a failure's words, prefixing those after the first message to keep them distinct."""
    signatures = array_compact("signatures")
    later_text = array_join(F.slice(signatures, 2, size(signatures)), " ")
    later_terms = transform(
        word_set(later_text), lambda word: concat(lit("later:"), word)
    )
    return concat(word_set(coalesce(get(signatures, 0), lit(""))), later_terms)
