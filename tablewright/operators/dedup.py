"""Exact duplicates: drop them, count them, list them.

Rows are compared in every column (or every column but an ordering column), nulls equal, text
exact. All operators group equal rows, which Spark pre-aggregates map-side, so a group of
copies that holds a large share of the table collapses before it is shuffled. Where only numbers
are asked for, two hashes stand for the row, so tasks hold no texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of copies one output task regenerates when copies are listed again.
COPIES_PER_TASK = 50_000


def compared_columns(df: DataFrame, ignore: Sequence[str] = ()) -> list[str]:
    return [c for c in df.columns if c not in set(ignore)]


def drop_exact_copies(df: DataFrame, order_col: str | None = None) -> DataFrame:
    """Keep one row of each group of identical rows.

    With ``order_col`` (a position such as a source line number) the rows are compared without
    it and the kept row is the first one, the smallest ``order_col``.
    """
    if order_col is None:
        return df.dropDuplicates()
    cols = compared_columns(df, [order_col])
    kept = df.groupBy(*cols).agg(F.min(order_col).alias(order_col))
    return kept.select(*df.columns)


def copy_groups(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """One row per distinct row with ``copies``, the number of times it occurs."""
    cols = compared_columns(df, ignore)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_totals(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """One row: ``rows_before``, ``rows_after`` (distinct rows) and ``removed`` (surplus copies).

    Three equal rows remove 2. Rows are compared by two hashes, 128 bits together; nested columns as they are.
    """
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    cols = [F.col(f"`{c}`") for c in compared_columns(df, [*ignore, *nested])]
    row = [*cols, *[c.isNull() for c in cols]]
    hashes = [F.xxhash64(F.lit(i), *row).alias(f"_hash{i}") for i in range(2)]
    groups = copy_groups(df.select(*hashes, *[F.col(f"`{c}`") for c in nested if c not in set(ignore)]))
    totals = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).cast("long").alias("rows_after"),
    )
    return totals.withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def repeat_rows(df: DataFrame, times: str, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Emit each row ``times`` times, spreading large repeat counts over many tasks.

    A row to be repeated a million times is first cut into chunks of ``per_task`` copies; the
    chunks are hash-distributed and only then expanded, so no single task produces all copies.
    """
    cols = [c for c in df.columns]
    n = F.col(times).cast("long")
    chunked = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(per_task)).cast("long")))
    ).withColumn("_size", F.least(F.lit(per_task).cast("long"), n - F.col("_chunk") * F.lit(per_task)))
    spread = chunked.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    expanded = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    return expanded.select(*cols)


def list_copies(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Every row that occurs more than once, each copy listed, with ``copies`` = its group size."""
    groups = copy_groups(df, ignore).where(F.col("copies") > 1)
    return repeat_rows(groups, "copies")
