"""Scale and binning expressions that map data values to chart coordinates.

A linear scale maps ``v`` from the domain ``[a, b]`` to the range ``[r0, r1]``
as ``r0 + (v - a) / (b - a) * (r1 - r0)``, unclamped; a zero-width domain maps
everything to ``r0``.  Null input stays null everywhere.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def scale_linear(v: Column, domain: tuple, out: tuple) -> Column:
    """Linear map of ``v`` from ``domain`` to ``out``; domain ends may be columns."""
    a, b = _as_col(domain[0]), _as_col(domain[1])
    r0, r1 = _as_col(out[0]), _as_col(out[1])
    width = b - a
    mapped = r0 + (v.cast("double") - a) / width * (r1 - r0)
    return F.when(v.isNull(), F.lit(None).cast("double")).when(width == 0, r0).otherwise(mapped)


def scale_sqrt(v: Column, domain: tuple, out: tuple) -> Column:
    """Linear map of square roots (sign kept) of the value and of the domain ends."""
    def root(x):
        return F.signum(x) * F.sqrt(F.abs(x))
    a = root(_as_col(domain[0]))
    b = root(_as_col(domain[1]))
    return scale_linear(root(v.cast("double")), (a, b), out)


def scale_log(v: Column, domain: tuple, out: tuple) -> Column:
    """Linear map of natural logs, with the value clamped into the domain first.

    Clamping before the logarithm maps 0 (and anything below the domain) to
    the start of the range instead of failing on ``ln 0``.
    """
    lo, hi = float(domain[0]), float(domain[1])
    clamped = F.when(v.isNull(), F.lit(None).cast("double")).when(
        v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v.cast("double"))
    return scale_linear(F.log(clamped), (math.log(lo), math.log(hi)), out)


def threshold_bin(v: Column, cuts: Sequence[float]) -> Column:
    """The number of cuts at or below ``v`` (0..len(cuts)); null for null ``v``."""
    cut_array = F.array(*[F.lit(float(c)) for c in cuts])
    count = F.size(F.filter(cut_array, lambda c: c <= v.cast("double")))
    return F.when(v.isNull(), F.lit(None).cast("int")).otherwise(count.cast("int"))
