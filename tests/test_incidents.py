import random
import string
from collections import Counter

from failsift.analytics.incidents import (
    INCIDENT_KEYS,
    incident_events,
    root_cause_incidents,
)
from failsift.plans import builds as plans
from failsift.sources.tables import SCHEMAS
from tests.support.costs import collect_task_metrics
from tests.support.frames import (
    assert_same_rows,
    at,
    execution,
    make_df,
    make_log_df,
    collect_sorted_rows,
    sql_rows,
)


def planted_message(build_id, hour, agent):
    if hour in (10, 11):
        return f"Gateway down after {build_id}ms"
    if agent == 7 and hour % 2:
        return "Disk full"
    if agent == 0 and build_id in (60, 62, 64):
        return "Total is wrong"
    return "Slow page" if (build_id, agent) in {(3, 1), (30, 2), (71, 3)} else None


def test_classifies_injected_failures_by_root_cause(spark):
    # Two CI jobs alternate; each builds once an hour and runs one test on each of ten agents.
    build_rows = [
        (build_id, build_id - 2, f"job-{build_id % 2}", "main", "x64", None)
        for build_id in range(80)
    ]
    rows = [
        execution(
            planted_message(build_id, build_id // 2, agent),
            build_id=build_id,
            agent=f"agent-{agent}",
            finished_at=at(hours=build_id // 2, minutes=agent),
        )
        for build_id in range(80)
        for agent in range(10)
    ]
    incidents_df = root_cause_incidents(
        make_log_df(spark, rows), make_df(spark, build_rows, SCHEMAS["builds"])
    )
    assert collect_sorted_rows(
        incidents_df, "cause_kind", "suspect", "wording", "events"
    ) == [
        ("code_change", "build 60", "total is wrong", 3),
        ("intermittent", None, "slow page", 3),
        ("machine", "agent-7", "disk full", 38),
        ("outage", "2025-03-03 10:00:00", "gateway down after #", 40),
    ]


def test_every_event_is_in_exactly_one_incident(spark, odd_dir):
    events_df = plans.incident_events(spark, odd_dir).select("row_id", "signature")
    assert_same_rows(
        events_df, sql_rows(odd_dir, "error_events", "row_id", "signature")
    )


def test_incident_event_counts_match_assigned_events(spark, odd_dir):
    event_counts = Counter(
        collect_sorted_rows(plans.incident_events(spark, odd_dir), *INCIDENT_KEYS)
    )
    incidents_df = plans.root_cause_incidents(spark, odd_dir).select(
        *INCIDENT_KEYS, "events"
    )
    assert_same_rows(
        incidents_df,
        [(*incident_key, count) for incident_key, count in event_counts.items()],
    )


def test_message_text_is_shuffled_at_most_once_per_cause_kind(spark, configure):
    # Use synthetic random-letter messages so neither masking nor compression can shrink them.
    rng = random.Random(3)
    messages = [
        "".join(rng.choices(string.ascii_lowercase, k=4000)) for _ in range(200)
    ]
    log_df = make_log_df(
        spark,
        [
            execution(message, build_id=build_id)
            for build_id, message in enumerate(messages)
        ],
    )
    build_rows = [
        (build_id, build_id - 1, "job", "main", "x64", None) for build_id in range(200)
    ]
    builds_df = make_df(spark, build_rows, SCHEMAS["builds"])
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    metrics = collect_task_metrics(
        spark, lambda: incident_events(log_df, builds_df).collect()
    )
    assert metrics.shuffled_bytes < 4 * sum(map(len, messages))


def test_unattributed_messages_are_not_shuffled_when_code_changes_exceed_broadcast_threshold(
    spark, configure
):
    # Use synthetic random-letter messages so neither masking nor compression can shrink them.
    rng = random.Random(4)
    messages = [
        "".join(rng.choices(string.ascii_lowercase, k=10_000)) for _ in range(300)
    ]
    code_change_failures = [
        execution("Total is wrong", test_name=f"sum {test_index}", build_id=build_id)
        for test_index in range(400)
        for build_id in (1, 2)
    ]
    log_df = make_log_df(spark, [*code_change_failures, *map(execution, messages)])
    build_rows = [
        (build_id, build_id - 1, "job", "main", "x64", None) for build_id in (1, 2)
    ]
    builds_df = make_df(spark, build_rows, SCHEMAS["builds"])
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    rows = []
    metrics = collect_task_metrics(
        spark, lambda: rows.extend(incident_events(log_df, builds_df).collect())
    )
    cause_counts = Counter((row.cause_kind, row.suspect) for row in rows)
    assert cause_counts == {
        ("code_change", "build 1"): 800,
        ("intermittent", None): 300,
    }
    assert metrics.shuffled_bytes < sum(map(len, messages)) / 3
