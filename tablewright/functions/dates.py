"""Date parsing that fails loudly.

A value that does not read is an error of the job, not a silent null: the expression raises
inside the executor (``raise_error``) so no extra pass over the data is needed to check it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions._cols import as_col


def _fail_unless_null(raw: Column, what: str) -> Column:
    return F.when(raw.isNotNull(), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), raw)))


def parse_date(col: str | Column, fmt: str, what: str = "date") -> Column:
    """Read text in one pattern (``yyyy/M/d`` accepts padded and unpadded fields).

    Null stays null; any other value that does not fit fails the job.
    """
    raw = as_col(col)
    return F.coalesce(F.try_to_date(raw, fmt), _fail_unless_null(raw, what))


def parse_date_first_match(col: str | Column, fmts: Sequence[str], what: str = "date") -> Column:
    """Read text written in any of several patterns, trying them in the given order.

    With ``["yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy"]`` a slash date is read month first and only
    read day first when the month would be invalid, so ``07/05/2023`` is 5 July and
    ``25/12/2023`` is 25 December. Text that fits none of them fails the job.
    """
    raw = as_col(col)
    return F.coalesce(*[F.try_to_date(raw, f) for f in fmts], _fail_unless_null(raw, what))


def with_dates(df: DataFrame, dates: dict[str, Column]) -> DataFrame:
    """``df`` with parsed date columns that fail the job on a bad value even where nobody reads them.

    Spark drops an unused column together with its check, but never a condition on rows.
    """
    readable = [parsed.isNotNull() | F.col(name).isNull() for name, parsed in dates.items()]
    return df.where(reduce(lambda a, b: a & b, readable)).withColumns(dates)


def column_date_format(df: DataFrame, col: str, fmts: Sequence[str]) -> str:
    """The first of ``fmts`` in which every non-null value of ``col`` reads, found in one aggregation.

    For a column whose writing style is not known in advance but is the same on every row: the
    column is then parsed with that one pattern (``parse_date``). Raises when no pattern fits all
    values.
    """
    raw = F.col(col)
    misses = df.agg(*[
        F.count_if(raw.isNotNull() & F.try_to_date(raw, f).isNull()).alias(f"_m{i}") for i, f in enumerate(fmts)
    ]).first()
    for i, f in enumerate(fmts):
        if misses[f"_m{i}"] == 0:
            return f
    raise ValueError(f"no date pattern fits every value of {col}: tried {list(fmts)}")
