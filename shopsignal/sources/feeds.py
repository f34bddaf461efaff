"""Formats of the six text feeds, and parsing of their lines into typed records.

Lines are split on every separator, without trimming or unquoting, and extra fields are ignored. All
functions take a batch or streaming DataFrame with the columns ``seq`` and ``line``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.parsing import (
    parse_epoch_seconds,
    parse_integer,
    parse_log_date,
)


@dataclass(frozen=True)
class FeedField:
    """A field in a feed's line format. If ``convert`` returns null, the line is marked malformed with ``error``."""

    name: str
    type: str = "string"
    convert: Callable[[Column], Column] = lambda token: token
    error: str | None = None


def _id_field(name: str) -> FeedField:
    return FeedField(name, "bigint", parse_integer, "bad_id")


_EPOCH_SECONDS = FeedField("ts", "timestamp", parse_epoch_seconds, "bad_time")


@dataclass(frozen=True)
class Feed:
    """A delimited line format. ``layout`` lists the fields by position, with None for skipped fields."""

    name: str
    separator: str
    layout: tuple[FeedField | None, ...]

    @property
    def fields(self) -> list[FeedField]:
        return [field for field in self.layout if field]

    @property
    def columns(self) -> list[str]:
        return ["seq", *(field.name for field in self.fields)]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["seq bigint", *(f"{field.name} {field.type}" for field in self.fields)]
        )

    def convert(self, tokens: Column) -> dict[str, Column]:
        """Convert a split line to one typed column per field. Missing or invalid values become null."""
        return {
            field.name: field.convert(F.get(tokens, i))
            for i, field in enumerate(self.layout)
            if field
        }

    def inspect(self, lines: DataFrame) -> DataFrame:
        """Parse lines and add ``feed``. Malformed lines get their first ``error`` and keep the raw ``line``."""
        tokens = F.col("texts")
        parsed_fields = F.struct(
            *(value.alias(name) for name, value in self.convert(tokens).items()),
            F.coalesce(F.array_size(tokens), F.lit(0)).alias("field_count"),
        )
        error = F.when(F.col("field_count") < len(self.layout), "missing_fields")
        for field in self.fields:
            if field.error:
                error = error.when(F.col(field.name).isNull(), field.error)
        # The generator blocks predicate pushdown, so each line is split and parsed only once.
        return (
            lines.withColumn("texts", F.split("line", self.separator))
            .select(*lines.columns, F.inline(F.array(parsed_fields)))
            .withColumns(
                {
                    "feed": F.lit(self.name),
                    "error": error,
                    "line": F.when(error.isNotNull(), F.col("line")),
                }
            )
            .drop("field_count")
        )

    def records(self, lines: DataFrame) -> DataFrame:
        """Return the valid lines as typed records."""
        return self.inspect(lines).filter(F.col("error").isNull()).select(self.columns)

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return the malformed lines unchanged, each with its error."""
        return (
            self.inspect(lines)
            .filter(F.col("error").isNotNull())
            .select("seq", "line", "error")
        )


def access_feed(timezone: str = "UTC") -> Feed:
    """The log of a web server in a ``zone`` such as Asia/Shanghai or +08:00. The zone in a line is ignored."""
    ts_field = FeedField(
        "ts", "timestamp", lambda token: parse_log_date(token, timezone), "bad_time"
    )
    return Feed(
        "access",
        " ",
        (
            FeedField("ip"),
            FeedField("user_id"),
            None,
            ts_field,
            None,
            FeedField("http_method"),
            FeedField("url"),
        ),
    )


BEHAVIOR = Feed(
    "behavior",
    ",",
    (
        _id_field("user_id"),
        _id_field("item_id"),
        _id_field("category_id"),
        FeedField("behavior"),
        _EPOCH_SECONDS,
    ),
)
ACCESS = access_feed()
AD_CLICK = Feed(
    "ad_click",
    ",",
    (
        _id_field("user_id"),
        _id_field("ad_id"),
        FeedField("province"),
        FeedField("city"),
        _EPOCH_SECONDS,
    ),
)
LOGIN = Feed(
    "login",
    ",",
    (_id_field("user_id"), FeedField("ip"), FeedField("event_type"), _EPOCH_SECONDS),
)
ORDER = Feed(
    "order",
    ",",
    (
        _id_field("order_id"),
        FeedField("event_type"),
        FeedField("tx_id"),
        _EPOCH_SECONDS,
    ),
)
RECEIPT = Feed(
    "receipt", ",", (FeedField("tx_id"), FeedField("pay_channel"), _EPOCH_SECONDS)
)

FEEDS = (BEHAVIOR, ACCESS, AD_CLICK, LOGIN, ORDER, RECEIPT)


def validate_mixed_feeds(lines: DataFrame) -> DataFrame:
    """Validate lines from all feeds in one pass, using the format named in each row's ``feed`` column.

    Adds ``ts``, which is null for malformed lines, and ``too_wide``, which flags lines with extra fields.
    """
    tokens = F.col("texts")

    def dispatch_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("feed") == feed.name, build_expr(feed)) for feed in FEEDS)
        )

    def extract_ids(feed: Feed) -> Column:
        id_indices = [
            i
            for i, field in enumerate(feed.layout)
            if field and field.convert is parse_integer
        ]
        return F.array(*(F.get(tokens, i) for i in id_indices)).cast("array<string>")

    num_extra_fields = F.array_size(tokens) - dispatch_by_feed(
        lambda feed: F.lit(len(feed.layout))
    )
    ids_are_valid = F.forall(
        dispatch_by_feed(extract_ids), lambda token: parse_integer(token).isNotNull()
    )
    ts = F.when(
        (num_extra_fields >= 0) & ids_are_valid,
        dispatch_by_feed(lambda feed: feed.convert(tokens)["ts"]),
    )
    tokenized = lines.withColumn(
        "texts", dispatch_by_feed(lambda feed: F.split("line", feed.separator))
    )
    return tokenized.withColumns({"ts": ts, "too_wide": num_extra_fields > 0}).drop(
        "texts"
    )
