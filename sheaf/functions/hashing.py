"""Repeatable pseudo-random numbers derived from row ids.

Sampling, splits and folds hash the row id with a seed, so membership depends
only on the id and the seed and never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2 ** 32)


def md5_prefix_number(seed, key: Column | str) -> Column:
    """The number written by the first eight hex digits of md5('<seed>:<key>')."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string") if isinstance(key, str)
                    else key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_unit(seed, key: Column | str) -> Column:
    """A uniform number in [0, 1) from md5('<seed>:<key>')."""
    return md5_prefix_number(seed, key) / F.lit(TWO_POW_32)


def split_label(seed, key: Column | str, test_share: float) -> Column:
    """'test' when the hashed unit number is below ``test_share``, else 'train'."""
    return F.when(md5_unit(seed, key) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))


def fold_of(seed, key: Column | str, folds: int) -> Column:
    """Fold number in 0..folds-1 from the md5 prefix number modulo ``folds``."""
    return F.pmod(md5_prefix_number(seed, key), F.lit(folds)).cast("int")


def hash_unit(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the given columns."""
    bits53 = 2 ** 53
    return F.pmod(F.xxhash64(*cols), F.lit(bits53)).cast("double") / F.lit(float(bits53))
