"""Exact half-away-from-zero rounding of a ratio of integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_round2(total: Column, count: Column) -> Column:
    """``total / count`` rounded to two decimals, halves away from zero, as a double.

    Rounds the exact ratio rather than its binary double: 201/200 gives 1.01 and
    -201/200 gives -1.01.  ``q = (200*|s| + n) div (2n)`` is the rounded hundredths of
    ``|s|/n``; the arithmetic runs in ``decimal(38,0)`` so large sums cannot overflow.
    Null when ``count`` is null or zero.
    """
    s = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    a = (F.abs(s) * 200 + n).cast("decimal(38,0)")
    b = (n * 2).cast("decimal(38,0)")
    # exact integer division: a - (a mod b) is a multiple of b
    q = ((a - F.pmod(a, b)) / b).cast("bigint")
    return F.when(n > 0, F.signum(s) * q.cast("double") / F.lit(100.0))
