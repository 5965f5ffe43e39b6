"""Tests for greedy fix ordering, triage sampling, frequent error sets and suite similarity."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from failsift.analytics import error_sets
from failsift.analytics.error_sets import frequent_error_sets
from failsift.analytics.fix_order import greedy_fix_order
from failsift.analytics.suite_profiles import similar_suites
from failsift.analytics.suites import triage_sample
from failsift.operators import joins
from failsift.sources.tables import read_log
from failsift.sources.workspace import materialize
from tests.support.costs import collect_task_metrics
from tests.support.frames import (
    assert_same_rows,
    execution,
    make_log_df,
    collect_sorted_rows,
    run_sql,
)


def reference_fix_order(events):
    tests_by_signature = defaultdict(set)
    for event in events:
        if event["test_name"] is not None:
            tests_by_signature[event["signature"]].add(
                (event["test_suite"], event["test_name"])
            )
    all_tests, covered = set().union(*tests_by_signature.values()), set()
    for rank in range(1, 11):
        best = min(
            tests_by_signature,
            key=lambda signature: (
                -len(tests_by_signature[signature] - covered),
                signature,
            ),
        )
        if newly_covered := tests_by_signature[best] - covered:
            covered |= newly_covered
            yield rank, best, len(newly_covered), len(tests_by_signature[best]), len(
                covered
            ) / len(all_tests)


def pairwise_cosine_similarities(counts):
    profiles = defaultdict(Counter)
    for row in counts:
        profiles[row["test_suite"]][row["signature"]] = row["events"]
    profiles = {
        suite: profile for suite, profile in profiles.items() if profile.total() >= 10
    }
    similarities = defaultdict(dict)
    for (suite, a), (other_suite, b) in itertools.permutations(profiles.items(), 2):
        norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
        similarities[suite][other_suite] = (
            sum(a[signature] * b[signature] for signature in a) / norm_product
        )
    return similarities


@pytest.mark.parametrize("shortlist", [3, 40])
def test_fix_order_matches_greedy_reference(spark, data_dir, shortlist):
    expected = reference_fix_order(run_sql(data_dir, "events"))
    assert_same_rows(
        greedy_fix_order(read_log(spark, data_dir), shortlist=shortlist), expected
    )


def test_fix_order_breaks_ties_by_lowest_signature_even_outside_shortlist(spark):
    tests_by_message = {"y": "1234", "z": "345", "a": "6"}
    rows = [
        execution(message, test_name=test)
        for message, tests in tests_by_message.items()
        for test in tests
    ]
    result_df = greedy_fix_order(make_log_df(spark, rows), shortlist=2)
    assert collect_sorted_rows(result_df, "fix_order", "signature") == [
        (1, "y"),
        (2, "a"),
        (3, "z"),
    ]


@pytest.mark.parametrize("min_runs", [1, 3, 5])
def test_frequent_sets_include_runs_with_many_distinct_errors(spark, min_runs):
    rng = random.Random(0)
    runs = [
        rng.sample("abcdefghijkl", size)
        for size in (12, 12, 11, 10, 6, 5, 4, 3, 3, 2, 1)
    ]
    rows = [
        execution(message, build_id=build_id)
        for build_id, run in enumerate(runs)
        for message in run * 2
    ]
    support_counts = Counter(
        (*itemset, None)[:3]
        for run in runs
        for size in (2, 3)
        for itemset in itertools.combinations(sorted(run), size)
    )
    expected = [
        (*key, n, n / len(runs)) for key, n in support_counts.items() if n >= min_runs
    ]
    assert_same_rows(frequent_error_sets(make_log_df(spark, rows), min_runs), expected)


def test_frequent_sets_deduplicate_wide_runs_and_do_not_materialize_rare_pairs(
    spark, monkeypatch
):
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(error_sets, "materialize", materialize_and_count)
    runs = [[f"same{i}x" for i in range(40)]] * 10
    # Model errors as grid points and runs as lines with one of five slopes, so each error
    # occurs in five runs but any pair of errors shares at most one.
    grid = list(itertools.product(range(13), repeat=2))
    for slope, offset in itertools.product(range(5), range(13)):
        runs.append([f"x{x}y{y}" for x, y in grid if (y + slope * x) % 13 == offset])
    rows = [
        execution(message, build_id=build_id)
        for build_id, run in enumerate(runs)
        for message in run
    ]
    result_df = (
        frequent_error_sets(make_log_df(spark, rows)).groupBy("suite_runs").count()
    )
    assert collect_sorted_rows(result_df) == [(10, math.comb(40, 2) + math.comb(40, 3))]
    assert max(row_counts) <= len(rows)


def test_triage_sample_is_not_biased_by_row_order(spark, sample_dir):
    row_ids = defaultdict(list)
    for event in run_sql(sample_dir, "error_events"):
        row_ids[event["test_suite"], event["signature"]].append(event["row_id"])
    sampled_rows = collect_sorted_rows(
        triage_sample(read_log(spark, sample_dir)).filter("events >= 10")
    )
    is_early = [row[2] < statistics.median(row_ids[row[:2]]) for row in sampled_rows]
    assert len(is_early) > 200 and 0.4 < statistics.mean(is_early) < 0.6


@pytest.mark.parametrize("naming", ["suite {}", "{} checks", "S{:05}"])
def test_matches_suites_sharing_only_low_weight_errors_at_scale(spark, naming):
    profiles = [[f"common{i % 7}x"] * 9 + ["everywhere"] for i in range(3000)]
    paired_suite_ids = range(len(profiles), len(profiles) + 6)
    high_weight_errors = {
        suite_id: [f"heavy{suite_id}x{i}" for i in range(8)]
        for suite_id in paired_suite_ids
    }
    for suite_id in paired_suite_ids:
        low_weight_errors = [
            f"light{suite_id // 2}x{len(naming)}x{i}" for i in range(60)
        ]
        profiles.append(
            [*high_weight_errors[suite_id] * 2, *low_weight_errors, "everywhere"]
        )
    profiles += [
        [error] * 10 for errors in high_weight_errors.values() for error in errors
    ]
    messages_by_suite = {
        naming.format(index): messages for index, messages in enumerate(profiles)
    }
    rows = [
        execution(message, test_suite=suite)
        for suite, messages in messages_by_suite.items()
        for message in messages
    ]
    nearest_by_suite = {
        row[0]: row[1:]
        for row in collect_sorted_rows(similar_suites(make_log_df(spark, rows)))
    }
    for suite_id in paired_suite_ids:
        assert nearest_by_suite[naming.format(suite_id)] == (
            naming.format(suite_id ^ 1),
            pytest.approx(61 / 93),
        )


def test_matches_suites_with_different_top_errors(spark):
    profiles = {suite: [suite] * 4 + ["b", "c", "d"] * 3 for suite in ("x", "y")}
    rows = [
        execution(message, test_suite=suite)
        for suite, messages in profiles.items()
        for message in messages
    ]
    result_df = similar_suites(make_log_df(spark, rows))
    assert_same_rows(result_df, [("x", "y", 27 / 43), ("y", "x", 27 / 43)])


def assert_closest_by_brute_force(spark, profiles, **options):
    rows = [
        execution(message, test_suite=suite)
        for suite, messages in profiles.items()
        for message in messages
    ]
    actual = collect_sorted_rows(similar_suites(make_log_df(spark, rows), **options))
    suite_indices = {suite: index for index, suite in enumerate(profiles)}
    error_indices = {
        message: index for index, message in enumerate(set().union(*profiles.values()))
    }
    vectors = np.zeros((len(suite_indices), len(error_indices)))
    for vector, messages in zip(vectors, profiles.values()):
        np.add.at(vector, [error_indices[message] for message in messages], 1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity_matrix = vectors @ vectors.T
    np.fill_diagonal(similarity_matrix, 0)
    expected_scores = {
        suite: score
        for suite, score in zip(profiles, similarity_matrix.max(axis=1))
        if score > 0
    }
    actual_scores = {suite: similarity for suite, _, similarity in actual}
    mismatch_count = sum(
        actual_scores.get(suite) != pytest.approx(score)
        for suite, score in expected_scores.items()
    )
    assert (mismatch_count, len(actual)) == (0, len(expected_scores))
    for suite, other_suite, similarity in actual:
        assert similarity == pytest.approx(
            similarity_matrix[suite_indices[suite], suite_indices[other_suite]]
        )


def test_matches_identical_profiles_on_error_shared_by_all_suites(spark):
    background_profiles = {
        f"suite {i}": ["timeout", *[f"own{i}x"] * 9] for i in range(3000)
    }
    assert_closest_by_brute_force(
        spark, background_profiles | {"x": ["timeout"] * 10, "y": ["timeout"] * 10}
    )


def test_nearest_suite_is_exact_with_single_ordering(spark):
    rng = random.Random(5)
    errors, weights = zip(*((f"error{i}x", 1 / (i + 1)) for i in range(400)))
    profiles = {
        f"suite {i}": rng.choices(errors, weights, k=rng.randint(10, 30))
        + [f"own{i}x"] * (i % 9)
        for i in range(300)
    }
    assert_closest_by_brute_force(
        spark, profiles | {"apart": ["unique"] * 10}, orderings=1
    )


def make_overlapping_profiles(num_suites):
    """Generate suite profiles from a small shared error pool, so similarity bounds prune few pairs."""
    rng = random.Random(7)
    errors = [f"error{i}x" for i in range(40)]
    return {f"suite {i}": rng.choices(errors, k=16) for i in range(num_suites)}


def test_nearest_suite_is_found_across_join_tiles(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 32)
    assert_closest_by_brute_force(spark, make_overlapping_profiles(150), orderings=1)


def test_shuffle_grows_at_most_linearly_with_suite_count(spark, configure):
    def count_shuffled_rows(profiles):
        rows = [
            execution(message, test_suite=suite)
            for suite, messages in profiles.items()
            for message in messages
        ]
        log_df = make_log_df(spark, rows)
        return collect_task_metrics(
            spark, lambda: similar_suites(log_df, orderings=2).collect()
        ).shuffled_rows

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert count_shuffled_rows(
        make_overlapping_profiles(600)
    ) <= 4.4 * count_shuffled_rows(make_overlapping_profiles(150))


def test_profile_replication_factor_does_not_grow_at_scale(spark, configure):
    def count_shuffled_rows(profiles):
        rows = [
            execution(message, test_suite=suite)
            for suite, messages in profiles.items()
            for message in messages
        ]
        log_df = materialize(make_log_df(spark, rows))
        return collect_task_metrics(
            spark, lambda: similar_suites(log_df, orderings=1).collect()
        ).shuffled_rows

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert count_shuffled_rows(
        make_overlapping_profiles(8000)
    ) <= 4.2 * count_shuffled_rows(make_overlapping_profiles(2000))
