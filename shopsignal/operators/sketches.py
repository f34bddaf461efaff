"""Fixed-size sketches of visitor sets: bitmaps and Bloom filters."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def build_bitmap_chunks(
    df: DataFrame, groups: Sequence[Column | str], offset: Column
) -> DataFrame:
    """Set bit ``offset`` in a per-group bitmap and return the ``set_bits`` count of each 4 KiB chunk (``piece``).

    A bitmap's chunks are distributed across the cluster, and empty chunks are not stored.
    """
    # Spark's bitmap functions use 1-based positions.
    with_position = df.withColumn("_position", offset + 1)
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("_position"))
    chunks = with_position.groupBy(
        *groups, F.bitmap_bucket_number("_position").alias("piece")
    )
    return chunks.agg(F.bitmap_count(bitmap).alias("set_bits"))


_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
# About 21 bits per member, for roughly one false positive in 3,000 lookups.
_MEMBERS_PER_BLOCK = 24


@dataclass(frozen=True)
class BloomTable:
    """A split-block Bloom filter stored as a table, so that it never has to fit on one machine.

    Each member sets one bit in each of the eight words of one block. A lookup is a join on the block index.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str) -> "BloomTable":
        block_count = (
            df.agg(F.approx_count_distinct(key)).first()[0] // _MEMBERS_PER_BLOCK + 1
        )
        words = (F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS)
        return cls(df.groupBy(_block_index(key, block_count)).agg(*words), block_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomTable":
        df = spark.read.parquet(path)
        first_row = df.select("block_count").first()
        return cls(df.drop("block_count"), first_row.block_count if first_row else 1)

    def save(self, path: str) -> None:
        self.blocks.withColumn(
            "block_count", F.lit(self.block_count).cast("bigint")
        ).write.parquet(path)

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the membership flag ``output_col``, with no false negatives and rare false positives.

        ``key`` must have the same type as the column the filter was built from.
        """
        all_bits_set = reduce(
            operator.and_,
            (
                F.col(word).bitwiseAND(_bit_mask(key, word)) != 0
                for word in _WORD_COLUMNS
            ),
        )
        joined = df.select("*", _block_index(key, self.block_count)).join(
            self.blocks, "block", "left"
        )
        return joined.select(
            *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
        )


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), block_count).alias("block")


def _bit_mask(key: str, word: str) -> Column:
    position = F.pmod(F.xxhash64(key, F.lit(word)), 64).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
