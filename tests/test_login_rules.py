import random

import pytest

from shopsignal.functions.time import SECOND
from shopsignal.operators.sequences import ARRIVAL_ORDER
from shopsignal.plans.accounts.rules import (
    burst_alerts,
    detect_consecutive_failures,
    detect_account_takeovers,
)
from shopsignal.sources.tables import SCHEMAS
from tests.support import assert_same_rows, make_df, numbered, collect_sorted_rows


def make_logins(spark, event_spec: str):
    """Build one account's logins in arrival order: ``F3`` is a failure at second 3, ``S4`` a success at second 4."""
    rows = [
        (1, "10.0.0.1", "fail" if token[0] == "F" else "success", int(token[1:]))
        for token in event_spec.split()
    ]
    return make_df(spark, numbered(rows), SCHEMAS["login_log"])


@pytest.mark.parametrize(
    "story, bursts, by_arrival, by_event_time",
    [
        (
            "F0 F1 F2 F3",
            [(0, 2, 3)],
            [(0, 1), (1, 2), (2, 3)],
            [(0, 1), (1, 2), (2, 3)],
        ),
        ("F0 F1 S2", [], [(0, 1)], [(0, 1)]),
        ("F0 F1 S3", [(0, 1, 2)], [(0, 1)], [(0, 1)]),
        ("F0 F2", [(0, 2, 2)], [], []),
        ("F10 F8", [(8, 10, 2)], [(10, 8)], []),
        ("F0 S0 F0 F2", [(0, 2, 2)], [], []),
        ("F0 F1 S0", [], [(0, 1)], []),
    ],
)
def test_burst_arrival_order_and_event_time_rules(
    spark, story, bursts, by_arrival, by_event_time
):
    events = make_logins(spark, story)
    ts_cols = ("first_fail_ts", "last_fail_ts")
    assert collect_sorted_rows(burst_alerts(events), *ts_cols, "failures") == bursts
    assert (
        collect_sorted_rows(
            detect_consecutive_failures(events, ARRIVAL_ORDER), *ts_cols
        )
        == by_arrival
    )
    assert (
        collect_sorted_rows(detect_consecutive_failures(events), *ts_cols)
        == by_event_time
    )


def reference_bursts(rows, min_failures: int, span: int) -> list[tuple]:
    closed_bursts, open_bursts = [], {}
    for _, user, _, outcome, ts in sorted(rows, key=lambda row: (row[4], row[0])):
        if user in open_bursts and ts > open_bursts[user][0] + span:
            closed_bursts.append((user, open_bursts.pop(user)))
        if outcome == "fail":
            open_bursts.setdefault(user, []).append(ts)
        else:
            open_bursts.pop(user, None)
    closed_bursts += open_bursts.items()
    return [
        (user, timestamps[0], timestamps[-1], len(timestamps))
        for user, timestamps in closed_bursts
        if len(timestamps) >= min_failures
    ]


@pytest.mark.parametrize("min_failures, span", [(2, 2), (1, 0), (3, 7), (2, 5000)])
def test_bursts_match_reference_for_multi_hour_attack(
    spark, tiny_slices, min_failures, span
):
    rng = random.Random(span)
    attack = [
        (1, None, "fail", second + rng.choice((0, 0, 0.5, 1)))
        for second in range(-50, 11_000, 2)
    ]
    noise = [
        (2, None, rng.choice(("fail",) * 5 + ("success",)), rng.randint(3500, 3700))
        for _ in range(400)
    ]
    rows = numbered(attack + noise + [(1, None, "success", 7201)])
    alerts = burst_alerts(
        make_df(spark, rows, SCHEMAS["login_log"]), min_failures, span * SECOND
    )
    assert_same_rows(alerts.drop("msg"), reference_bursts(rows, min_failures, span))


@pytest.mark.parametrize(
    "story, alerts",
    [
        ("F0 F100 F101 F102 S159", [(159, 4, 0, True)]),
        ("F100 F101 F102 S160", []),
        ("F0 F1 S2 F3 S4", []),
        ("S0 F1 F1 F1 S1", [(1, 3, 1, False)]),
    ],
)
def test_detects_account_takeovers(spark, story, alerts):
    assert (
        collect_sorted_rows(
            detect_account_takeovers(make_logins(spark, story)),
            "ts",
            "failures",
            "first_fail_ts",
            "new_address",
        )
        == alerts
    )
