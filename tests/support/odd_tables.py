"""Small synthetic tables whose low cardinality produces many ties, duplicates and edge cases."""

import random
from datetime import timedelta

import pyarrow.parquet as pq

from failsift.sources.tables import SCHEMAS
from tests.support.frames import arrow_table, at

SUITES = [
    *["api"] * 5,
    "ui",
    "ui",
    "API",
    "api ",
    "",
    "007",
    "NA",
    'a, "b"\n',
    "\uffee",
    "😀",
    None,
]
STATUSES = [
    *["PASSED", "FAILED"] * 4,
    "UNSTABLE",
    "UNSTABLE",
    "failed",
    "\xa0FAILED\t",
    "",
    None,
]
# Synthetic failure messages, some intentionally malformed.
MESSAGES = [
    *[None, "", " \t", "\u2003\x1f", "None", "!!!", "?", "\uffee", "😀", "<*> {n}x"],
    *["Timeout after {n} s"] * 4,
    "TIMEOUT after {n}ms",
    "Refused by 192.0.2.{n} and 192.0.2.1, not x192.0.2.3",
    "Refused by ١٩٢.٠.٢.{n}",
    'Open project "app {n}" as e2e_run_{n}\r\nat C:\\\\logs\\',
    "Crash\n at f ({word}.js:{n}:7)\n at g (app/Main.java:1{n})\n at h (grid.js:9)",
    "No link. Bad path.",
    "Bad path. No link.",
    "the page shows no {word} for this user at all today",
    "the page shows no {word} for this user at all {word}",
    "残り{n}件 コード {n}",
]
WORDS = ["grid", "menu", "tabs", "today", "größe"]
CELLS = [
    "api",
    "ui",
    "007",
    "NA",
    '"null"',
    "FAILED",
    "FAILED",
    '"UNSTABLE"',
    "",
    " ",
    "Crash 1",
]
CELLS += ["Crash 2", '"a, ""b""\r\n\n c"', '5" disk', "end\\", '"\\"', "größe😀"]
HEADERS = [
    "TEST_SUITE,EXECUTION RESULT,FAILURE MESSAGE 1,FAILURE MESSAGE 2",
    '"FAILURE MESSAGE 2",EXECUTION RESULT,TEST_SUITE,FAILURE MESSAGE 1',
    'TEST_SUITE,"EXECUTION RESULT",FAILURE MESSAGE 1,TEST_SUITE',
    'test_suite,EXECUTION RESULT ,"a,\nb",FAILURE MESSAGE 1',
]
MESSAGE_SETTINGS = [
    None,
    None,
    None,
    " FAILURE MESSAGE 2\t,,FAILURE MESSAGE 1",
    "NOTES",
    "",
]
TICK = timedelta(microseconds=1)


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        {
            "test_executions": _random_executions(rng),
            "export_files": _random_exports(rng),
            "rig_results": _add_random_duplicates(
                rng, [_random_rig_result(rng, i) for i in range(200)]
            ),
            "builds": _add_random_duplicates(
                rng, [_random_build(rng, i) for i in range(1, 15)]
            ),
            "result_corrections": _add_random_duplicates(
                rng, [_random_correction(rng, i) for i in range(60)]
            ),
            "triage_labels": [_make_label_row(rng, i) for i in range(500)],
            "known_issues": [_make_issue_row(rng, i) for i in range(40)],
            "suite_owners": [
                ("api", "a", "x"),
                ("ui", "a", "y"),
                ("", None, "x"),
                ("NA", "b", None),
            ],
        },
    )


def write_tables(output_dir, tables):
    """Write every table in ``SCHEMAS`` as Parquet. Those missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_csv(rng, num_records=40):
    lines = [rng.choice(HEADERS)]
    for _ in range(rng.choice([0, num_records, num_records, num_records])):
        lines.append(
            ",".join(rng.choices(CELLS, k=rng.choice([4, 4, 4, 4, 4, 0, 1, 3, 5])))
        )
    prefix = rng.choice(["", "", "\ufeff", "\ufeff \t\n"])
    suffix = rng.choice(["", "\n", "\r\n", "\n\n ", "\n", '\napi,FAILED,"cut ""off'])
    return prefix + rng.choice(["\n", "\r\n"]).join(lines) + suffix


def _random_message(rng):
    template = rng.choice(MESSAGES)
    return template and template.format(n=rng.randrange(4), word=rng.choice(WORDS))


def _random_timestamp(rng):
    """Pick a jittered half-hour mark around a DST gap, on days 1-2 weeks apart (+/- 1 day)."""
    day = rng.choice([0, 1, 6, 6, 7, 14, 21, 22, 36, 37, 43, 44, 50])
    return (
        at(days=day, minutes=30 * rng.randrange(7))
        + rng.choice([0, 0, 0, -1, 1]) * TICK
    )


def _random_executions(rng):
    rows = []
    for row_id in rng.sample(range(1500), 1500):
        row = {
            "build_id": rng.choice([None, *range(1, 17)]),
            "test_suite": rng.choice(SUITES),
            "test_name": rng.choice(["login", "login", "logout", "", None]),
            "attempt": rng.choice([1, 1, 2, 3, None, 2**31 - 1]),
            "agent": rng.choice(["one", "two", "", None]),
            "execution_result": rng.choice(STATUSES),
            "failure_message_1": _random_message(rng),
            "failure_message_2": _random_message(rng),
            "duration_ms": rng.choice([None, -1, 0, rng.randrange(1000)]),
            "finished_at": _random_timestamp(rng) if rng.random() < 0.95 else None,
        }
        if rows and rng.random() < 0.15:
            row = rng.choice(rows[:40])
        day = timedelta(days=1)
        delay = rng.choice(
            [0 * day, 0 * day, 0 * day, day, day + TICK, 20 * day, -40 * day]
        )
        rows.append(
            row
            | {"row_id": row_id, "received_at": (row["finished_at"] or at()) + delay}
        )
    return rows


def _random_exports(rng):
    contents = [
        None,
        "",
        " \n\t\r\n",
        "\ufeff",
        '"',
        *(generate_edge_case_csv(rng) for _ in range(30)),
    ]
    names = ["007", "_hidden", "a b+c%41.csv", "x/../y=ü.csv", "*.csv"]
    rows = [
        {"content": content, "message_columns": rng.choice(MESSAGE_SETTINGS)}
        for content in contents
    ]
    rows += rows[-12:] + [row | {"suite_column": "TEST_SUITE"} for row in rows[-6:]]
    return [
        row
        | {
            "file_name": f"{names[i % len(names)]}{i}",
            "uploaded_at": _random_timestamp(rng),
        }
        for i, row in enumerate(rows)
    ]


def _random_rig_result(rng, result_id):
    messages = [_random_message(rng) for _ in range(3)]
    exit_code = rng.choice([None, 0, 404, -9])
    return (
        result_id,
        "rig",
        rng.choice(SUITES),
        rng.choice(STATUSES),
        *messages,
        exit_code,
    )


def _random_build(rng, build_id):
    parent_id = rng.choice([*[build_id - 1] * 8, 1, build_id, build_id + 1, None])
    branch = rng.choice(["main", "Main", "topic", "topic", None])
    platform = rng.choice(["x64", "x64", "x64", "arm", "", None])
    started_at = _random_timestamp(rng) if rng.random() < 0.9 else None
    return (
        build_id,
        parent_id,
        rng.choice(["web", "app"]),
        branch,
        platform,
        started_at,
    )


def _random_correction(rng, correction_id):
    row_id = rng.choice([*range(1494, 1504)])
    values = (rng.choice(["api", "added", None]), rng.choice(STATUSES))
    messages = (_random_message(rng), _random_message(rng))
    return (
        correction_id,
        row_id,
        at(days=rng.randrange(3)),
        rng.random() < 0.3,
        *values,
        *messages,
    )


def _make_label_row(rng, label_id):
    cause = rng.choice(["timing", "test_data", "", None])
    return (label_id, rng.randrange(1600) // 4 * 4, cause, _random_timestamp(rng))


def _make_issue_row(rng, issue_id):
    suite = rng.choice([None, "api", "api", "", "unknown"])
    return (
        issue_id,
        suite,
        _random_message(rng),
        _random_timestamp(rng),
        rng.choice([None, _random_timestamp(rng)]),
    )


def _add_random_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 5)
