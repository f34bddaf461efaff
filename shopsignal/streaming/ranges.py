"""Summarize a batch as a few timestamp or ID ranges, used for data skipping when scanning stored rows."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32
_MAX_BLOCKS = 4096
# Initial bucket width for timestamps: 2**26 microseconds is about one minute.
_MINUTE_BITS = 26


@dataclass(frozen=True)
class Ranges:
    """Sorted, disjoint, inclusive integer ranges. Timestamps are epoch microseconds."""

    bounds: tuple[tuple[int, int], ...] = ()

    @classmethod
    def covering(
        cls, intervals: Iterable[tuple[int, int]], limit: int = MAX_RANGES
    ) -> "Ranges":
        """Merge ``intervals`` into at most ``limit`` covering ranges, preserving the widest gaps."""
        gaps, start, end = [], None, None
        for low, high in sorted((low, high) for low, high in intervals if low <= high):
            if start is None:
                start, end = low, high
            elif low > end + 1:
                gaps.append((end, low))
            end = max(end, high)
        if start is None:
            return cls()
        widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: limit - 1])
        return cls(
            tuple(
                (low, high)
                for (_, low), (high, _) in pairwise(
                    [(None, start), *widest_gaps, (end, None)]
                )
            )
        )

    @classmethod
    def of(
        cls, df: DataFrame, low: Column | str, high: Column | str, bucket_bits: int = 6
    ) -> "Ranges":
        """Build ranges covering each row's ``low`` to ``high``, widening buckets until few enough remain to collect."""
        buckets = (
            df.groupBy(F.shiftright(low, bucket_bits))
            .agg(F.min(low), F.max(high))
            .take(_MAX_BLOCKS + 1)
        )
        if len(buckets) > _MAX_BLOCKS:
            return cls.of(df, low, high, bucket_bits + 8)
        return cls.covering(bucket[1:] for bucket in buckets)

    @classmethod
    def of_times(
        cls, df: DataFrame, start: Column | str, end: Column | str
    ) -> "Ranges":
        return cls.of(df, F.unix_micros(start), F.unix_micros(end), _MINUTE_BITS)

    def __iter__(self) -> Iterator[tuple[int, int]]:
        return iter(self.bounds)

    def widened(self, lower_margin: int, upper_margin: int) -> "Ranges":
        return self.covering(
            (low - lower_margin, high + upper_margin) for low, high in self
        )

    def overlaps(self, first: int, last: int) -> bool:
        return any(low <= last and first <= high for low, high in self)

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Filter ``df`` to rows whose timestamp or integer ``column`` falls within any of the ranges."""
        to_literal = (
            "timestamp_micros({}L)" if dict(df.dtypes)[column] == "timestamp" else "{}L"
        ).format
        predicate = " OR ".join(
            f"{column} BETWEEN {to_literal(low)} AND {to_literal(high)}"
            for low, high in self
        )
        return df.filter(predicate or "false")
