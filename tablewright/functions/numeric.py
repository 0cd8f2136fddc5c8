"""Numeric expressions: correlation with its labels, percentages, rounding and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions._cols import as_col


def correlation(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over the rows where both values are present (an aggregate).

    Null, not an error, when fewer than two pairs exist or either side has no variance.
    """
    xc, yc = as_col(x), as_col(y)
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


# Limits of the strength labels: |r| below 0.3 is weak, below 0.7 moderate, otherwise strong.
WEAK_BELOW = 0.3
MODERATE_BELOW = 0.7


def correlation_strength(r: str | Column) -> Column:
    rc = as_col(r)
    return (
        F.when(rc.isNull(), F.lit(None).cast("string"))
        .when(F.abs(rc) < WEAK_BELOW, F.lit("weak"))
        .when(F.abs(rc) < MODERATE_BELOW, F.lit("moderate"))
        .otherwise(F.lit("strong"))
    )


def correlation_direction(r: str | Column) -> Column:
    rc = as_col(r)
    return (
        F.when(rc.isNull(), F.lit(None).cast("string"))
        .when(rc > 0, F.lit("positive"))
        .otherwise(F.lit("negative"))
    )


def percent_of(part: str | Column, base: str | Column) -> Column:
    """``part / base * 100``; null when the base is 0 or null."""
    return F.try_divide(as_col(part), as_col(base)) * F.lit(100.0)


def round_half_even(col: str | Column, digits: int) -> Column:
    """Round the binary value half to even (``rint`` on a scaled value), like Python's ``round``."""
    scale = float(10**digits)
    return F.rint(as_col(col) * F.lit(scale)) / F.lit(scale)


def format_amount(col: str | Column, digits: int = 2) -> Column:
    """Display text with thousands separators and a fixed number of decimals.

    Rounds half to even from the exact binary value: 1234567.891 -> ``1,234,567.89``.
    """
    return F.format_number(as_col(col), digits)
