"""Hash function that maps a visitor to a bitmap offset."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size and hash multiplier of the visitor bitmap. Stored counts are comparable only if these values match.
BITMAP_BITS = 2**29
BITMAP_SEED = 61


def bitmap_offset(
    value: Column, bits: int = BITMAP_BITS, seed: int = BITMAP_SEED
) -> Column:
    """Return an offset from 0 to ``bits - 1``: the base-``seed`` polynomial hash of the value cast to a string."""
    if bits < 1 or bits.bit_count() != 1:
        raise ValueError(f"the bitmap size must be a power of two, not {bits}")
    if seed < 1 or bits * seed >= 2**62:
        raise ValueError(
            f"a bitmap of {bits} bits cannot be hashed with seed {seed} in 64-bit integers"
        )
    return F.aggregate(
        F.split(value.cast("string"), ""),
        F.lit(0).cast("bigint"),
        lambda acc, char: (acc * seed + F.ascii(char)) % bits,
    )
