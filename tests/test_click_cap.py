import pytest

from shopsignal.plans.marketing.click_cap import ClickCap
from shopsignal.sources.tables import SCHEMAS
from tests.support import make_df, numbered, collect_sorted_rows

SHOP_LOCAL_MIDNIGHT = 57_600


@pytest.mark.parametrize(
    "cap, passed, warned",
    [
        (ClickCap(2), [1, 2, SHOP_LOCAL_MIDNIGHT], [3]),
        (ClickCap(2, reset=False), [1, 2], [3]),
        (ClickCap(4), [1, 2, 3, SHOP_LOCAL_MIDNIGHT - 1, SHOP_LOCAL_MIDNIGHT], []),
        (ClickCap(0), [], [1, SHOP_LOCAL_MIDNIGHT]),
    ],
)
def test_applies_cap_in_event_time_order(spark, cap, passed, warned):
    event_times = (2, 3, SHOP_LOCAL_MIDNIGHT - 1, SHOP_LOCAL_MIDNIGHT, 1, None)
    clicks = make_df(
        spark,
        numbered([(7, 31, "North", "Town", ts) for ts in event_times]),
        SCHEMAS["ad_click_log"],
    )
    assert collect_sorted_rows(cap.passed(clicks), "ts") == [(ts,) for ts in passed]
    message = f"Click ad over {cap.max_count} times today."
    assert collect_sorted_rows(cap.warnings_of(cap.decisive(clicks)), "ts", "msg") == [
        (ts, message) for ts in warned
    ]


def test_rejects_negative_cap():
    with pytest.raises(ValueError):
        ClickCap(-1)
