"""Generate a small synthetic shop dataset covering the edge cases that the table schemas allow.

Keys are skewed, timestamps cluster around day and window boundaries and often tie, rows arrive late or are
duplicated, IDs reach the limits of their type, any value may be null, and some lines are deliberately malformed.
"""

import random
from datetime import date
from pathlib import Path

from tests.support import timestamp_at, epoch_seconds_at, write_shop

BIGGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
# Midnight UTC, a DST transition in the test session's time zone, midnight UTC+8, and the next midnight UTC.
PEAK_TIME_OFFSETS = (0, 19_800, 57_600, 86_400)
URLS = (
    "/",
    "/",
    "/",
    "/checkout",
    "/Checkout",
    "/item/1?ref=a,b",
    "/商品",
    "/\U0001f600",
    "/\uffee",
    "",
    "/a",
    "/b",
)

MALFORMED_LINES = {
    "behavior": [
        "1,2,3,pv",
        "user_id,item_id,category_id,behavior,seconds",
        f" 1,2,3,pv,{epoch_seconds_at(0)}",
        f"\ufeff1,2,3,pv,{epoch_seconds_at(0)}",
        f"1,{2**63},3,pv,{epoch_seconds_at(0)}",
        f"1,2,3.0,pv,{epoch_seconds_at(0)}",
        f"١,2,3,pv,{epoch_seconds_at(0)}",
        f"1,2,3,pv,{epoch_seconds_at(0)}000",
        f"1,2,3,pv,{epoch_seconds_at(0)}\r",
        "1,2,3,pv,-1",
        "1,2,+,pv,5",
        ",,,,",
        f"1\t2\t3\tpv\t{epoch_seconds_at(0)}",
    ],
    "access": [
        "10.0.0.1 - - 09/03/2025:00:00:01 +0000 GET",
        "10.0.0.1 - - 29/02/2025:00:00:01 +0000 GET /",
        "10.0.0.1 - - 09/03/2025:24:00:00 +0000 GET /",
        "10.0.0.1 - - 09/03/2025:00:00:60 +0000 GET /",
        "10.0.0.1 - - 9/03/2025:00:00:01 +0000 GET /",
        "10.0.0.1 - - 31/12/1969:23:59:59 +0000 GET /",
        "10.0.0.1 - - 01/01/2100:00:00:00 +0000 GET /",
        "10.0.0.1  - - 09/03/2025:00:00:01 +0000 GET /",
    ],
    "ad_click": [
        "1,2,North",
        f'"1",2,North,Town,{epoch_seconds_at(0)}',
        "1,2,North,Town,4102444800",
    ],
    "login": [
        "1,10.0.0.1,fail",
        f"x,10.0.0.1,fail,{epoch_seconds_at(0)}",
        "1,10.0.0.1,fail,",
    ],
    "order": ["1,create,", f"1e3,create,,{epoch_seconds_at(0)}", "1,pay,t1,soon"],
    "receipt": ["t1,card", "t1,card, 5"],
}
UNUSUAL_LINES = {
    "behavior": [
        f"+007,-0,{'0' * 30}3,pv,+0{epoch_seconds_at(1)},further,fields",
        f"7,2,3,,{epoch_seconds_at(2)}",
        "7,2,3,pv,0",
    ],
    "access": [
        "10.0.0.1 - - 09/03/2025:00:00:01 +0800 GET /a HTTP/1.1",
        "   29/02/2024:23:59:59  GET ",
    ],
    "ad_click": [f"1,1,,,{epoch_seconds_at(3)},"],
    "login": [f"01,,fail,{epoch_seconds_at(3)}", f"1,,,{epoch_seconds_at(40)}"],
    "order": [f"-5,create,,{epoch_seconds_at(3)},", f"-5,pay,,{epoch_seconds_at(903)}"],
    "receipt": [f",,{epoch_seconds_at(3)}", f"\ufefft1,card,{epoch_seconds_at(3)}"],
}


class _EventRandomizer(random.Random):
    def key(self, num_keys: int) -> int:
        """Sample a key from a skewed distribution in which key 1 gets over a third of the rows."""
        if self.random() < 0.02:
            return self.choice((BIGGEST_ID, SMALLEST_ID, -7, 0))
        return 1 if self.random() < 0.35 else self.randint(2, num_keys)

    def address(self, num_keys: int) -> str:
        return f"10.0.0.{self.key(num_keys) % 250}"

    def moment(self) -> int:
        max_jitter = self.choice((8, 8, 40, 70, 1000, 4000))
        return (
            self.choice(PEAK_TIME_OFFSETS)
            + self.randint(-max_jitter, max_jitter)
            + self.choice((0, 0, 0, 900, 1800, 3600))
        )

    def arrivals(self, events: list[tuple], time_at: int = -1) -> list[tuple]:
        """Return the events in simulated arrival order, with random delays and some duplicates."""
        with_duplicates = events + self.sample(events, len(events) // 20)
        delays = (0, 0, 0, 0, 1, 2, 3, 4, 30, 62, 650, 700, 5000, 90_000)
        return sorted(
            with_duplicates,
            key=lambda event: event[time_at] + self.choice(delays) + self.random(),
        )


def _generate_behavior_events(rng: _EventRandomizer) -> list[tuple]:
    behaviors = ("pv",) * 6 + ("cart", "cart", "fav", "buy", "buy", "PV", "pv ", "uv")
    items = [rng.key(25) for _ in range(1500)]
    return [
        (
            rng.key(60),
            item,
            item % 3 + (rng.random() < 0.1),
            rng.choice(behaviors),
            rng.moment(),
        )
        for item in items
    ]


def _generate_requests(rng: _EventRandomizer) -> list[tuple]:
    methods = ("GET",) * 8 + ("get", "POST")
    visits = [
        (rng.address(9), "-", rng.moment(), rng.choice(methods), rng.choice(URLS))
        for _ in range(1500)
    ]
    crawler_requests = [
        ("10.0.0.99", "-", 100 + step, "GET", f"/list/{step}" if step else "/")
        for step in range(16)
    ]
    burst_requests = [
        ("10.0.0.98", "-", 130 + step // 3, "GET", rng.choice(URLS))
        for step in range(45)
    ]
    return visits + crawler_requests + burst_requests


def _generate_clicks(rng: _EventRandomizer) -> list[tuple]:
    provinces = ("North", "north", "", "南")
    return [
        (rng.key(12), rng.key(4), rng.choice(provinces), "Town", rng.moment())
        for _ in range(2400)
    ]


def _logins(rng: _EventRandomizer) -> list[tuple]:
    outcomes = ("fail",) * 12 + ("success", "success", "success", "FAIL", "locked")
    attempts = [
        (rng.key(40), rng.address(150), rng.choice(outcomes), rng.moment())
        for _ in range(1500)
    ]
    return attempts + [
        (2, "10.0.1.1", "fail", 3580 + second) for second in range(60) if second % 7
    ]


def _orders(rng: _EventRandomizer) -> list[tuple]:
    event_types = ("create",) * 4 + ("pay",) * 4 + ("modify", "Pay")
    tx_ids = [f"t{rng.key(200)}" if rng.random() < 0.85 else "" for _ in range(1200)]
    return [
        (rng.key(300), rng.choice(event_types), tx_id, rng.moment()) for tx_id in tx_ids
    ]


def _generate_receipt(rng: _EventRandomizer, tx_id: str, paid_at: int) -> tuple:
    tx_id_variant = rng.choice(
        (tx_id, tx_id, tx_id, tx_id, tx_id.upper(), f" {tx_id} ", tx_id + "x")
    )
    return tx_id_variant, rng.choice(("card", "bank", "")), paid_at + rng.randint(-5, 7)


def _generate_marketing_events(rng: _EventRandomizer) -> list[tuple]:
    behaviors = (
        "view",
        "view",
        "view",
        "download",
        "download",
        "install",
        "uninstall",
        "View",
    )
    channels = ("store", "chat")
    return [
        (
            f"device-{rng.key(40)}",
            rng.choice(behaviors),
            rng.choice(channels),
            rng.moment(),
        )
        for _ in range(500)
    ]


def _generate_events(rng: _EventRandomizer) -> dict[str, list[tuple]]:
    orders = _orders(rng)
    return {
        "behavior": rng.arrivals(_generate_behavior_events(rng)),
        "access": rng.arrivals(_generate_requests(rng), time_at=2),
        "ad_click": rng.arrivals(_generate_clicks(rng)),
        "login": rng.arrivals(_logins(rng)),
        "order": rng.arrivals(orders),
        "receipt": rng.arrivals(
            [_generate_receipt(rng, *order[2:]) for order in rng.sample(orders, 700)]
        ),
    }


def _log(rng: _EventRandomizer, events: list[tuple], time_at: int) -> list[tuple]:
    rows, seq = [], -50
    for event in events:
        seq += rng.choice((1, 1, 3, 10**9))
        values = list(event)
        values[time_at] += rng.choice((0,) * 8 + (0.001, 0.999999))
        rows.append(
            (seq, *(None if rng.random() < 0.015 else value for value in values))
        )
    rng.shuffle(rows)
    return rows


def _format_line(feed: str, event: tuple) -> str:
    if feed == "access":
        ip, user, seconds, method, url = event
        return f"{ip} {user} - {timestamp_at(seconds):%d/%m/%Y:%H:%M:%S} +0000 {method} {url}"
    return ",".join(map(str, (*event[:-1], epoch_seconds_at(event[-1]))))


def _generate_raw_lines(rng: _EventRandomizer) -> list[tuple]:
    raw_lines = [(rng.random(), "unknown", "1,2,3")]
    for feed, events in _generate_events(rng).items():
        raw_lines += [
            (index / len(events), feed, _format_line(feed, event))
            for index, event in enumerate(events)
        ]
        raw_lines += [
            (rng.random(), feed, line)
            for line in (None, "", *MALFORMED_LINES[feed], *UNUSUAL_LINES[feed])
        ]
    raw_lines.sort(key=lambda row: row[:2])
    rows = [(3 * index, feed, line) for index, (_, feed, line) in enumerate(raw_lines)]
    rng.shuffle(rows)
    return rows


def write_edge_case_shop(directory: Path, seed: int = 1) -> str:
    rng = _EventRandomizer(seed)
    events = _generate_events(rng)
    tables = {
        f"{feed}_log": _log(rng, rows, 2 if feed == "access" else -1)
        for feed, rows in events.items()
    }
    marketing_rows = _log(rng, rng.arrivals(_generate_marketing_events(rng)), -1)
    redelivered_lines = [
        (-index, "behavior", _format_line("behavior", event))
        for index, event in enumerate(events["behavior"][-40:], 1)
    ]
    verdicts = ("abusive", "clean", "clean", "Clean", None)
    return write_shop(
        directory,
        **tables,
        marketing_log=marketing_rows + rng.sample(marketing_rows, 30),
        raw_lines=_generate_raw_lines(rng) + redelivered_lines,
        account_reviews=[
            (review_id, rng.key(50), rng.choice(verdicts), date(2025, 3, 9))
            for review_id in range(80)
        ],
    )
