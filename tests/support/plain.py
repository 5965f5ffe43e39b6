"""Naive pure-Python reference implementations for logic that has no reference SQL."""

import itertools
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from fractions import Fraction

from failsift.functions.csv_text import NULL_TOKENS
from failsift.functions.signatures import MASKS


def signature(message):
    text = (message or "").lower()
    for mask in MASKS:
        text = re.sub(mask.pattern, mask.replacement, text)
    return " ".join(text.replace("\\" * 2, "\\").split())


def extract_words(text):
    return frozenset(token for token in re.findall(r"[^\W_]+", text) if token.isalpha())


def jaccard(a, b):
    return Fraction(len(a & b), len(a | b) or 1)


def components(nodes, edges):
    """Return the set of connected components."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(pairs):
    """Group (member, label) pairs by label and return the sets of members."""
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return {frozenset(group) for group in members.values()}


def parse_csv(text):
    """Parse CSV into (raw text, cells) records, or return None if a quote is unterminated."""
    records = []
    cells = [""]
    start = 0
    state = "start"
    text = text.removeprefix("\ufeff") + "\n"
    for position, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == '"' else state
            cells[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            cells, state = [*cells, ""], "start"
        elif char == "\n":
            record = text[start:position].removesuffix("\r")
            if record.strip(" \t"):
                records.append((record, cells))
            cells, start, state = [""], position + 1, "start"
        elif text[position : position + 2] != "\r\n":
            cells[-1] += char
            state = "plain"
    return None if state == "quoted" else records


@dataclass
class Export:
    outcome: str
    lists: tuple = (None, None, None)
    kept: list = field(default_factory=list)
    malformed: list = field(default_factory=list)

    @property
    def accepted(self):
        return self.outcome in ("ok", "warned")


def read_export(upload):
    if upload["content"] is None:
        return Export("not_found")
    records = parse_csv(upload["content"])
    if not records:
        return Export("unreadable" if records is None else "empty")

    def get_setting(name, default):
        return default if upload.get(name) is None else upload[name]

    header = records[0][1]
    required_cols = [
        get_setting("suite_column", "TEST_SUITE"),
        get_setting("status_column", "EXECUTION RESULT"),
    ]
    message_cols = get_setting(
        "message_columns", "FAILURE MESSAGE 1,FAILURE MESSAGE 2"
    ).split(",")
    message_cols = list(filter(None, map(str.strip, message_cols)))
    missing_required = [name for name in required_cols if name not in header]
    skipped_cols = [name for name in message_cols if name not in header]
    used_cols = [name for name in message_cols if name in header]
    checks = {
        "missing_required": missing_required,
        "no_message_columns": not used_cols,
        "warned": skipped_cols,
    }
    outcome = next((outcome for outcome, applies in checks.items() if applies), "ok")
    export = Export(
        outcome,
        tuple(
            ", ".join(names) for names in (missing_required, skipped_cols, used_cols)
        ),
    )

    for record_number, (text, cells) in enumerate(
        records[1:] if export.accepted else [], start=1
    ):
        if len(cells) != len(header):
            handling = "dropped" if len(cells) > len(header) else "padded"
            export.malformed.append(
                (record_number, len(header), len(cells), handling, text)
            )
        if len(cells) <= len(header):
            values = [
                None if cell in NULL_TOKENS else cell
                for cell in cells + [""] * len(header)
            ]
            suite, status, *messages = (
                values[header.index(name)] for name in required_cols + used_cols
            )
            export.kept.append((record_number, suite, status, messages))
    return export


def events(executions):
    """Yield (suite, signature, status, example) events. Reports show the first-sorting example."""
    for sort_key, suite, status, messages in executions:
        if suite is not None and status in ("FAILED", "UNSTABLE"):
            signatures = [signature(message) for message in messages]
            for position, error_signature in enumerate(signatures):
                if error_signature and error_signature not in signatures[:position]:
                    yield suite, error_signature, status, (
                        position,
                        sort_key,
                        messages[position],
                    )


def report(executions, top_n=5):
    totals = Counter((suite, status) for _, suite, status, _ in executions)
    for suite, suite_events in itertools.groupby(
        sorted(events(executions)), lambda event: event[0]
    ):
        errors = []
        for _, error_events in itertools.groupby(suite_events, lambda event: event[1]):
            _, _, statuses, examples = zip(*error_events)
            status_counts = (statuses.count("FAILED"), statuses.count("UNSTABLE"))
            errors.append((min(examples)[2], len(statuses), *status_counts))
        errors.sort(key=lambda error: -error[1])
        top_errors = (errors + [("", 0, 0, 0)] * top_n)[:top_n]
        yield (
            suite,
            *itertools.chain(*top_errors),
            sum(error[1] for error in errors[top_n:]),
            max(totals[suite, "FAILED"] - sum(error[2] for error in top_errors), 0),
            max(totals[suite, "UNSTABLE"] - sum(error[3] for error in top_errors), 0),
        )
