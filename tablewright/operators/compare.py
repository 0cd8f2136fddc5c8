"""Whether two tables hold the same rows, whatever their order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(source: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: ``source_rows``, ``stored_rows``, ``missing_rows`` and ``unexpected_rows``.

    Rows are equal if all columns are, nulls equal; a row that ``source`` has n times must be
    stored n times, and each copy too few or too many counts. Copies are added up before rows are
    shuffled, so a row that fills much of a table costs no more than others.
    """
    sides = source.withColumns({"_source": F.lit(1), "_stored": F.lit(0)}).unionByName(
        stored.select(*source.columns).withColumns({"_source": F.lit(0), "_stored": F.lit(1)}))
    per_row = sides.groupBy(*source.columns).agg(F.sum("_source").alias("_source"), F.sum("_stored").alias("_stored"))
    surplus = F.col("_source") - F.col("_stored")
    sums = {"source_rows": F.col("_source"), "stored_rows": F.col("_stored"),
            "missing_rows": F.greatest(surplus, F.lit(0)), "unexpected_rows": F.greatest(-surplus, F.lit(0))}
    return per_row.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in sums.items()])
