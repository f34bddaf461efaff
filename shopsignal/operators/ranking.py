"""Top-N rankings and text report formatting."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.time import ZERO, format_timestamp
from shopsignal.operators.lanes import LANE, repartition_into_lanes
from shopsignal.operators.windows import Windows
from shopsignal.session import shuffle_partitions

# Report templates. In English: "window end time", then "<label> = <entry>, popularity = <score>" per rank.
REPORT_HEADING = "窗口结束时间：%s\n"
REPORT_LINE = "NO%d：\t%s = %s\t热门度 = %d\n"
REPORT_FOOTER = "\n==========================================\n\n"
ITEM_LABEL = "商品ID"
PAGE_LABEL = "页面URL"


def first_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``n`` rows per task before the shuffle, but only up to
    ``windowGroupLimitThreshold``. For larger ``n``, salted subgroups are limited first to the same effect.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, not {n}")

    def limit_per_group(candidates: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*groups, *salt).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, F.pmod(F.xxhash64(*df.columns), shuffle_partitions(spark))
        )
    return limit_per_group(df)


def top_n(
    df: DataFrame, groups: Sequence[str], entry: str, score: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` entries, ranked in ``place`` by descending score, then ascending entry."""
    other_cols = [name for name in df.columns if name not in groups]
    return first_n_per_group(df, groups, [F.desc(score), entry], n).select(
        *groups, "place", *other_cols
    )


def top_n_per_window(
    counts: DataFrame, entry: str, score: str, n: int = 5, groups: Sequence[str] = ()
) -> DataFrame:
    return top_n(counts, ["window_end", *groups], entry, score, n)


def top_n_over_spans(
    spans: DataFrame,
    windows: Windows,
    entry: str,
    score: str,
    n: int,
    groups: Sequence[str] = (),
    lanes: int | None = None,
) -> DataFrame:
    """Compute ``top_n_per_window`` over spans, expanding only the entries that can reach the top ``n``.

    Each span is decomposed into aligned blocks of 1, 2, 4, ... windows (dyadic intervals). Entries in a block
    appear in all of its windows, so only its top ``n`` are kept. This produces about log2(overlap) rows per
    span instead of overlap.

    Pass ``lanes`` if the spans are already partitioned into lanes. Each lane's top entries are then shuffled
    only once, and all rankings for a window end up in the same ``LANE``.
    """
    num_levels = windows.overlap.bit_length()
    payload_cols = [
        name for name in spans.columns if name not in ("first_window", "last_window")
    ]
    level, block = F.col("_level"), F.col("_block")
    width = F.call_function("shiftleft", F.lit(1).cast("bigint"), level)
    low = F.call_function("shiftright", F.col("first_window") + width - 1, level)
    high = F.call_function("shiftright", F.col("last_window") + 1, level)
    # Of the blocks low..high-1 inside the span, only the first and last can lack a sibling.
    boundary_blocks = F.array(
        F.when((low % 2 != 0) | (high - low == 1), low),
        F.when((high % 2 != 0) & (high - low > 1), high - 1),
    )
    blocks = (
        spans.withColumn("_level", F.explode(F.lit(list(range(num_levels)))))
        .filter(low < high)
        .select(*payload_cols, "_level", F.explode(boundary_blocks).alias("_block"))
        .filter(block.isNotNull())
    )
    if lanes:
        groups = [*groups, LANE]
        # All blocks containing a given window fall within the same top-level block.
        root_block = F.shiftright(block * width, num_levels - 1)
        blocks = repartition_into_lanes(
            top_n(blocks, ["_block", "_level", *groups], entry, score, n),
            [root_block],
            lanes,
        )
    candidates = top_n(blocks, ["_block", "_level", *groups], entry, score, n).select(
        *payload_cols,
        (block * width).alias("first_window"),
        ((block + 1) * width - 1).alias("last_window"),
    )
    return top_n_per_window(windows.expand(candidates), entry, score, n, groups)


def format_ranking_report(
    ranked: DataFrame, entry: str, score: str, label: str, utc_offset: timedelta = ZERO
) -> DataFrame:
    """Format each window's ranking, assumed to be small, as text. Returns ``window_end`` and ``report``."""
    line = F.format_string(REPORT_LINE, "place", F.lit(label), entry, score)
    lines = F.sort_array(F.collect_list(F.struct("place", line.alias("text"))))["text"]
    heading = F.format_string(
        REPORT_HEADING, format_timestamp("window_end", utc_offset)
    )
    report = F.concat(heading, F.array_join(lines, ""), F.lit(REPORT_FOOTER))
    return ranked.groupBy("window_end").agg(report.alias("report"))


def write_reports(reports: DataFrame, path: str) -> None:
    """Write reports to a new directory of UTF-8 text files, each sorted by ``window_end``."""
    without_trailing_newline = F.left("report", F.length("report") - 1)
    reports.sortWithinPartitions("window_end").select(
        without_trailing_newline
    ).write.text(path)
