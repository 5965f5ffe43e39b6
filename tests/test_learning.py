import itertools
import json
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from failsift import Mask, error_events
from failsift.learning import causes
from failsift.learning.clusters import error_clusters
from failsift.learning.mask_rules import mask_rule_suggestions
from failsift.learning.risk import next_failure_risk
from failsift.learning.templates import error_templates
from failsift.operators.events import with_signatures
from failsift.plans import estimates
from failsift.sources.tables import SCHEMAS, read_log
from tests.support import plain
from tests.support.frames import (
    at,
    execution,
    make_df,
    make_log_df,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)


def signature_totals(data_dir):
    return sorted(
        Counter(row["signature"] for row in run_sql(data_dir, "error_events")).items()
    )


def scatter(word_sets):
    """Return the sum of squared distances from unit-length word vectors to their centroid."""
    vector_sum = Counter()
    for words in word_sets:
        vector_sum.update(dict.fromkeys(words, len(words) ** -0.5))
    return len(word_sets) - sum(weight**2 for weight in vector_sum.values()) / len(
        word_sets
    )


def test_failures_get_latest_label_and_data_split(spark, data_dir):
    labels = read_table_rows(data_dir, "triage_labels")
    cutoff = max(label["labelled_at"] for label in labels) - timedelta(days=14)
    failure_ids = [event["row_id"] for event in run_sql(data_dir, "error_events")]
    expected = {row_id: (row_id, "unlabelled", None) for row_id in failure_ids}
    for label in sorted(
        labels, key=lambda label: (label["labelled_at"], label["label_id"])
    ):
        if label["cause"] is not None and label["row_id"] in expected:
            split = "test" if label["labelled_at"] > cutoff else "train"
            expected[label["row_id"]] = (label["row_id"], split, label["cause"])
    rows = collect_sorted_rows(estimates.failure_cause_classifier(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(expected.values())
    train_causes = {row[2] for row in rows if row[1] == "train"}
    assert all(row[3] in train_causes and 0 <= row[4] <= 1 for row in rows)


def test_cause_model_beats_baseline_and_can_be_reloaded(spark, sample_dir, tmp_path):
    predictions = estimates.failure_cause_classifier(spark, sample_dir, str(tmp_path))
    held_out = predictions.where("data_split = 'test'").collect()
    accuracy = statistics.mean(
        row.labelled_cause == row.predicted_cause for row in held_out
    )
    (run_dir,) = tmp_path.iterdir()
    metrics = json.loads((run_dir / "quality.json").read_text())
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= metrics["baseline_accuracy"] + 0.25

    input_df = with_signatures(
        read_log(spark, sample_dir).join(predictions, "row_id", "left_semi")
    )
    scored_df = causes.predict_causes(
        PipelineModel.load(str(run_dir / "model")), input_df
    )
    columns = ("row_id", "predicted_cause")
    assert collect_sorted_rows(scored_df, *columns) == collect_sorted_rows(
        predictions, *columns
    )


@pytest.mark.parametrize("held_out_cause", ["timing", "never seen"])
def test_held_out_labels_do_not_leak_into_training(spark, held_out_cause):
    log_df = make_log_df(
        spark, map(execution, ["Too slow 1", "Disk full", "Disk full", "Too slow 2"])
    )
    labels = [
        (1, 0, "timing", at()),
        (2, 1, "machine", at()),
        (3, 2, held_out_cause, at(days=14)),
    ]
    failures_df = causes.labelled_failures(
        log_df, make_df(spark, labels, SCHEMAS["triage_labels"])
    )
    scored_df = causes.predict_causes(
        causes.train_cause_model(failures_df), failures_df
    )
    expected = ["timing", "machine", "machine", "timing"]
    assert collect_sorted_rows(scored_df, "row_id", "predicted_cause") == list(
        enumerate(expected)
    )


def test_every_recent_verdict_gets_a_risk_score(spark, odd_dir):
    verdicts = run_sql(odd_dir, "verdicts")
    cutoff = max(row["finished_at"] for row in verdicts) - timedelta(days=14)
    columns = ("row_id", "test_suite", "test_name", "is_failing")
    expected = [
        tuple(map(row.get, columns)) for row in verdicts if row["finished_at"] > cutoff
    ]
    rows = collect_sorted_rows(estimates.next_failure_risk(spark, odd_dir))
    assert [row[:4] for row in rows] == sorted(expected)
    assert all(0 <= row[4] <= 1 for row in rows)


def test_risk_separates_failures_from_passes(spark, sample_dir, tmp_path):
    risks = estimates.next_failure_risk(spark, sample_dir, str(tmp_path))
    risks = pd.DataFrame(
        collect_sorted_rows(risks, "is_failing", "risk"), columns=["is_failing", "risk"]
    )
    num_failing = risks.is_failing.sum()
    num_passing = (~risks.is_failing).sum()
    auc = (
        risks.risk.rank()[risks.is_failing].mean() - (num_failing + 1) / 2
    ) / num_passing
    metrics = json.loads(next(tmp_path.glob("*/quality.json")).read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert auc >= 0.78 and metrics["error_ratio"] <= 0.8


def test_risk_has_no_leakage_from_same_or_later_timestamps(spark):
    def compute_risks(recent_message):
        past = [
            execution("Crash" * (day % 6 < 3), finished_at=at(days=day))
            for day in range(24)
        ]
        recent = [
            execution(recent_message, finished_at=at(days=day)) for day in (40, 40, 41)
        ]
        result = next_failure_risk(make_log_df(spark, past + recent))
        return [risk for _, risk in collect_sorted_rows(result, "row_id", "risk")]

    after_passes = compute_risks(None)
    after_failures = compute_risks("Crash")
    assert after_passes[:2] == pytest.approx(after_failures[:2])
    assert after_passes[2] != pytest.approx(after_failures[2])


def test_risk_scoring_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rows = [
        execution("Crash" * (day % 6 < 3), finished_at=at(days=day))
        for day in range(30)
    ]
    risks = collect_sorted_rows(
        next_failure_risk(make_log_df(spark, rows)), "row_id", "risk"
    )
    assert [row_id for row_id, _ in risks] == list(range(16, 30))
    assert (
        all(0 < risk < 1 for _, risk in risks) and len({risk for _, risk in risks}) > 1
    )


def test_risk_is_zero_when_training_data_has_no_failures(spark):
    log_df = make_log_df(
        spark, [execution(), execution("Crash", finished_at=at(days=20))]
    )
    assert collect_sorted_rows(next_failure_risk(log_df), "row_id", "risk") == [
        (1, 0.0)
    ]


def test_clusters_are_compact_and_determined_by_word_set(spark, data_dir):
    rows = collect_sorted_rows(error_clusters(read_log(spark, data_dir)))
    assert [row[:2] for row in rows] == signature_totals(data_dir)
    clusters, cluster_by_words = defaultdict(list), {}
    for signature, _, cluster_id in rows:
        words = plain.extract_words(signature)
        assert cluster_id == cluster_by_words.setdefault(words, cluster_id)
        assert cluster_id in (range(20) if words else [None])
        clusters[cluster_id].append(words)
    clusters.pop(None, None)
    assert sum(map(scatter, clusters.values())) <= 0.6 * scatter(
        sum(clusters.values(), [])
    )


def test_clustering_handles_large_vocabulary(spark):
    words = map("".join, itertools.product("ghijklmnopqrstuvwxyz", repeat=3))
    vocabularies = [" ".join(itertools.islice(words, 150)) for _ in range(20)]
    texts = [
        f"{vocab} {next(words)}"
        for i, vocab in enumerate(vocabularies)
        for _ in range(41 + i)
    ]
    clusters = defaultdict(list)
    for signature, _, cluster_id in collect_sorted_rows(
        error_clusters(make_log_df(spark, map(execution, texts)))
    ):
        clusters[cluster_id].append(plain.extract_words(signature))
    assert sum(map(scatter, clusters.values())) <= 0.05 * scatter(
        sum(clusters.values(), [])
    )


def test_templates_mask_only_differing_tokens(spark, data_dir):
    rows = collect_sorted_rows(error_templates(read_log(spark, data_dir)))
    assert [row[:2] for row in rows] == signature_totals(data_dir)
    signatures_by_template = defaultdict(list)
    for signature, _, template in rows:
        signatures_by_template[template].append(signature.split(" "))
    for template, signatures in signatures_by_template.items():
        differs = [len(set(tokens)) > 1 for tokens in zip(*signatures, strict=True)]
        assert template.split(" ") == [
            "<*>" if d else t for d, t in zip(differs, signatures[0])
        ]
        assert 2 * sum(differs) <= len(differs)


def test_template_count_is_at_most_half_of_stem_count(spark, sample_dir):
    rows = collect_sorted_rows(error_templates(read_log(spark, sample_dir)))
    stems = {
        re.sub("[a-z0-9]*[0-9][a-z0-9]*", "#", signature) for signature, _, _ in rows
    }
    assert 2 * len({template for _, _, template in rows}) <= len(stems)


def test_suggested_masks_merge_reported_number_of_signatures(spark):
    messages = [
        "took 5ms",
        "took 70ms",
        "took 70ms",
        "waited 9ms",
        "at 0x7f",
        "at 0x80a",
        "v2",
    ]
    log_df = make_log_df(
        spark, map(execution, [*messages, "image 85f318e", "image ab12cd3", "defaced"])
    )
    suggestions = mask_rule_suggestions(log_df)
    assert collect_sorted_rows(suggestions.drop("pattern")) == [
        ("0x7f", 2, 2, 1, 1),
        ("5ms", 4, 3, 2, 1),
        ("85f318e", 2, 2, 1, 1),
    ]

    def count_signatures(*masks):
        return error_events(log_df, masks).agg(count_distinct("signature")).first()[0]

    for pattern, merged in collect_sorted_rows(
        suggestions, "pattern", "signatures_merged"
    ):
        assert (
            count_signatures() - count_signatures(Mask("suggested", pattern, "<new>"))
            == merged
        )


def test_mask_suggestion_counts_match_python_regex(spark, data_dir):
    totals = signature_totals(data_dir)
    suggestions = collect_sorted_rows(mask_rule_suggestions(read_log(spark, data_dir)))
    assert suggestions
    for pattern, example, events, signatures, remaining, merged in suggestions:
        matched = {text: count for text, count in totals if re.search(pattern, text)}
        masked = {re.sub(pattern, "<new>", text) for text in matched}
        assert re.fullmatch(pattern, example)
        assert (events, signatures) == (sum(matched.values()), len(matched))
        assert (remaining, merged) == (len(masked), len(matched) - len(masked))
