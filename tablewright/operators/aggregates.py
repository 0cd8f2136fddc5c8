"""Grouped answers: zero-filled two-way counts, top-k lists, totals that are 0 when empty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordering import number_bounded
from tablewright.session import materialize


def sum_or_zero(col: str | Column) -> Column:
    """Sum in which nulls add nothing and an empty or all-null sum is 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0))


def crosstab_counts(df: DataFrame, row_col: str, col_col: str, count_name: str = "rows") -> DataFrame:
    """Counts for every pair of a non-null ``row_col`` value and a non-null ``col_col`` value.

    Both value sets come from the data, and pairs that never occur together are present with
    0. The pairs are counted first, so the values and the grid come from that small table; rows
    with a null in either column count in no cell, but their other value is in the grid.
    """
    pairs = materialize(df.groupBy(row_col, col_col).agg(F.count(F.lit(1)).cast("long").alias(count_name)))
    rows, cols = (pairs.select(c).where(F.col(c).isNotNull()).distinct() for c in (row_col, col_col))
    grid = rows.crossJoin(cols)
    return grid.join(pairs, [row_col, col_col], "left").select(
        row_col, col_col, F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position (a top-k per partition, then merged)."""
    return number_bounded(df.orderBy(*order).limit(k), order, name)
