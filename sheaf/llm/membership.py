"""Approximate sets of 64-bit hashes with a fixed size.

A filter never misses a member and lets some others through, so its users
check what passes against the exact table.  Its size is set beforehand, not by
the data, which makes it safe to send to every executor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_BITS = 25


def hash_filter(keys: DataFrame, log_bits: int = LOG_BITS) -> np.ndarray:
    """A filter of ``2 ** log_bits`` bits over the long column ``key``.

    The driver receives at most one number for each 64 bits.
    """
    place = F.shiftrightunsigned("key", 64 - log_bits)
    cells = (keys.select(F.shiftright(place, 6).alias("cell"),
                         F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(key, {64 - log_bits}) & 63 AS INT))")
                         .alias("bit"))
             .groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow())
    found = np.zeros(1 << (log_bits - 6), dtype=np.uint64)
    found[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return found


def passes(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``keys`` may be in the set."""
    place = keys >> np.uint64(64 - (len(found).bit_length() + 5))
    return (found[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
