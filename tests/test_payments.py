import pytest

from shopsignal.functions.time import HOUR, ZERO
from shopsignal.plans.payments.orders import (
    NOT_CREATED,
    NOT_PAID,
    PAID,
    PAID_LATE,
    classify_create_events,
    aggregate_order_milestones,
    with_order_status,
)
from shopsignal.plans.payments.reconciliation import (
    reconcile,
    reconcile_one_to_one,
    unmatched_payments,
    valid_payments,
)
from shopsignal.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    epoch_seconds_at,
    make_df,
    numbered,
    collect_sorted_rows,
    run_sql,
    write_shop,
)


def order(spark, *events):
    return make_df(
        spark,
        numbered([(90, event_type, "", ts) for event_type, ts in events]),
        SCHEMAS["order_log"],
    )


@pytest.mark.parametrize(
    "events, verdicts",
    [
        ([("create", 0), ("modify", 5), ("pay", 899)], [PAID]),
        ([("create", 0), ("pay", 900)], [f"timeout：{epoch_seconds_at(900)}000"]),
        ([("pay", 0), ("create", 0)], [f"timeout：{epoch_seconds_at(900)}000"]),
        ([("create", 0), ("create", 1), ("pay", 2)], [PAID, PAID]),
        ([("pay", 5)], []),
    ],
)
def test_classifies_each_create_event(spark, events, verdicts):
    assert [
        message
        for (message,) in collect_sorted_rows(
            classify_create_events(order(spark, *events)), "msg"
        )
    ] == verdicts


@pytest.mark.parametrize(
    "events, grace, outcomes",
    [
        ([("create", 0), ("pay", 900)], ZERO, [PAID_LATE]),
        ([("create", 0), ("pay", 2000)], None, [PAID_LATE]),
        ([("create", 0), ("pay", 2000)], HOUR, [PAID_LATE]),
        ([("create", 0), ("pay", 2000)], ZERO, [NOT_PAID, NOT_CREATED]),
        ([("pay", 0), ("create", 5)], None, [PAID]),
        ([("pay", 0), ("create", 5)], ZERO, [NOT_PAID, NOT_CREATED]),
        ([("pay", 5)], None, [NOT_CREATED]),
        ([("modify", 5)], None, []),
    ],
)
def test_order_status_reflects_events_and_grace_period(spark, events, grace, outcomes):
    statuses = with_order_status(
        aggregate_order_milestones(order(spark, *events)), grace=grace
    )
    assert [message for (message,) in collect_sorted_rows(statuses, "msg")] == outcomes


def test_matching_interval_bounds_are_inclusive(spark):
    timestamps = (6, 7, 15, 16)
    payments = make_df(
        spark,
        numbered([(1, "pay", f"t{ts}", 10) for ts in timestamps]),
        SCHEMAS["order_log"],
    )
    receipts = make_df(
        spark,
        numbered([(f"t{ts}", "card", ts) for ts in timestamps]),
        SCHEMAS["receipt_log"],
    )
    assert collect_sorted_rows(
        reconcile(valid_payments(payments), receipts), "status", "tx_id"
    ) == [
        ("matched", "t15"),
        ("matched", "t7"),
        ("unmatched_payment", "t16"),
        ("unmatched_payment", "t6"),
        ("unmatched_receipt", "t16"),
        ("unmatched_receipt", "t6"),
    ]


def test_payment_matches_even_if_nearest_receipt_is_too_early(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        order_log=numbered([(1, "pay", "a", 100), (2, "pay", "b", 100)]),
        receipt_log=numbered(
            [
                ("a", "card", 96),
                ("a", "card", 105),
                ("b", "card", 110),
                ("b", "card", 90),
            ]
        ),
    )
    assert collect_sorted_rows(
        unmatched_payments(spark, shop), "tx_id", "reason", "receipt_seq"
    ) == [("b", "receipt_late", 3)]


def _reference_one_to_one_matches(shop: str):
    rows = run_sql(
        shop,
        """
        select tx_id, epoch_us(ts), false, seq, order_id from order_log
        where event_type = 'pay' and tx_id <> '' and ts is not null
        union all
        select tx_id, epoch_us(ts), true, seq, null from receipt_log where tx_id is not null and ts is not null
        order by all
        """,
    )

    def make_unmatched_row(tx_id, _, is_receipt, seq, order_id):
        if is_receipt:
            return "unmatched_receipt", tx_id, None, None, seq
        return "unmatched_payment", tx_id, seq, order_id, None

    pending = {}
    for row in rows:
        tx_id, micros, is_receipt = row[:3]
        previous = pending.pop(tx_id, None)
        if (
            previous
            and previous[2] != is_receipt
            and micros - previous[1] <= (5e6 if is_receipt else 3e6)
        ):
            payment, receipt = (previous, row) if is_receipt else (row, previous)
            yield "matched", tx_id, payment[3], payment[4], receipt[3]
            continue
        if previous:
            yield make_unmatched_row(*previous)
        pending[tx_id] = row
    yield from (make_unmatched_row(*row) for row in pending.values())


def test_one_to_one_reconciliation_matches_reference(spark, any_shop, tiny_slices):
    assert_same_rows(
        reconcile_one_to_one(spark, any_shop), _reference_one_to_one_matches(any_shop)
    )
