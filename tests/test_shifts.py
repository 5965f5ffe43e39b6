import functools
import math
from collections import Counter, defaultdict

import pytest

from failsift.analytics.shifts import failure_rate_shifts
from failsift.sources.tables import read_log
from tests.support.frames import (
    at,
    execution,
    make_log_df,
    collect_sorted_rows,
    read_table_rows,
)


def period_cost(executions, failures, total):
    counts = [count for count in (failures, executions - failures) if count]
    return 3 * math.log(total) - 2 * sum(
        count * math.log(count / executions) for count in counts
    )


def min_segmentation_cost(days):
    total = sum(day.total() for day in days)

    @functools.cache
    def min_cost_from(start):
        costs, counts = [], Counter()
        for end, day in enumerate(days[start:], start + 1):
            counts += day
            if end == len(days) or start + 7 <= end <= len(days) - 7:
                costs.append(
                    period_cost(counts.total(), counts[True], total)
                    + min_cost_from(end)
                )
        return min(costs, default=0)

    return min_cost_from(0)


@pytest.mark.parametrize(
    ("days", "periods"),
    [
        (13, [(0, 12, 52, 24, 24 / 52, None)]),
        (14, [(0, 6, 28, 0, 0, None), (7, 13, 28, 28, 1, 0)]),
    ],
)
def test_change_point_requires_seven_days_on_each_side(spark, days, periods):
    rows = [
        execution("Crash" if d > 6 else None, finished_at=at(days=d))
        for d in range(days)
    ] * 4
    rows.append(execution(execution_result="SKIPPED", finished_at=at(days=30)))
    expected = [
        ("api", at(days=a).date(), at(days=b).date(), *rest) for a, b, *rest in periods
    ]
    assert (
        collect_sorted_rows(failure_rate_shifts(make_log_df(spark, rows))) == expected
    )


def test_periods_cover_each_suite_with_minimum_segmentation_cost(spark, data_dir):
    suites = defaultdict(lambda: defaultdict(Counter))
    periods = defaultdict(list)
    for row in read_table_rows(data_dir, "test_executions"):
        suite, time, status = (
            row["test_suite"],
            row["finished_at"],
            row["execution_result"],
        )
        if suite is not None and time and status in ("PASSED", "FAILED", "UNSTABLE"):
            suites[suite][time.date()][status != "PASSED"] += 1
    for suite, *period in collect_sorted_rows(
        failure_rate_shifts(read_log(spark, data_dir))
    ):
        periods[suite].append(period[:4])
    assert periods.keys() == suites.keys()

    for suite, days in suites.items():
        total = sum(day.total() for day in days.values())
        for first_day, last_day, executions, failures in periods[suite]:
            daily_counts = [
                counts for day, counts in days.items() if first_day <= day <= last_day
            ]
            period_counts = sum(daily_counts, Counter())
            assert (executions, failures) == (
                period_counts.total(),
                period_counts[True],
            )
            assert len(daily_counts) >= min(7, len(days))
        assert sum(period[2] for period in periods[suite]) == total
        cost = sum(period_cost(*period[2:], total) for period in periods[suite])
        assert cost == pytest.approx(
            min_segmentation_cost([days[day] for day in sorted(days)])
        )
