"""Ordered numbering of rows.

``dense_keys`` numbers the rows of a table of any size 1..N in a total order without moving the
whole table into one task: rows are range-partitioned on the order, sorted inside each
partition, and materialized so the sampled range bounds cannot change; each row's key is then
its position inside its partition plus the number of rows in all earlier partitions. Only one
count per partition (at most ``spark.sql.shuffle.partitions`` numbers) reaches the driver.

``number_bounded`` is for results whose size is bounded by design (a handful of departments,
four quartiles, a top-k list): a plain ``row_number`` over one window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.lookup import broadcast_if_small
from tablewright.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def dense_keys(df: DataFrame, order: Sequence[Column], key: str) -> DataFrame:
    """Prepend ``key`` = 1..N following ``order``, which must be a total order of the rows.

    Scales with the table: the sort is distributed and no partition holds more than its share
    of the range. ``order`` entries are sort expressions such as ``F.col(c).asc_nulls_last()``.
    """
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rowid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    part = F.shiftright(F.col("_rowid"), _ROW_BITS)
    sizes = {r["_part"]: r["count"] for r in ranged.groupBy(part.alias("_part")).count().collect()}
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    # one text, which the optimizer turns into a constant, however many partitions there are
    offset_expr = F.get(F.split(F.lit(",".join(map(str, offsets or [0]))), ",").cast("array<long>"), part.cast("int"))
    local = F.col("_rowid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    keyed = ranged.withColumn(key, (offset_expr + local + F.lit(1)).cast("long"))
    return keyed.select(key, *[c for c in df.columns])


def number_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Append ``name`` = 1..N in ``order`` within each group, for groups too large for one task.

    All rows are numbered along (group, order), and each group's numbers then start from 1.
    ``order`` must be a total order of a group's rows.
    """
    keyed = dense_keys(df, [*[F.col(c).asc_nulls_last() for c in by], *order], "_number")
    starts = keyed.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(F.min("_number").alias("_start"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
    return keyed.join(broadcast_if_small(starts), same).select(*df.columns, (F.col("_number") - F.col("_start") + 1).alias(name))


def with_last_known(df: DataFrame, order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Append ``name``: the latest non-null ``value`` up to each row in ``order``, null before the first one.

    Rows are range-partitioned on ``order``. Each partition starts from the last value known
    before it, which is one value a partition on the driver, so no task sees more than its range.
    """
    ranged = df.withColumn(name, value).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("_rowid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rowid"), _ROW_BITS)
    last = F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_rowid")))
    before, known = [], None
    for r in ranged.groupBy(part.alias("_part")).agg(last.alias("_last")).orderBy("_part").collect():
        before.append((r["_part"], known))
        known = known if r["_last"] is None else r["_last"]
    fields = [T.StructField("_at", T.LongType()), T.StructField("_before", ranged.schema[name].dataType)]
    before = df.sparkSession.createDataFrame(before, T.StructType(fields))
    here = F.last(name, ignorenulls=True).over(Window.partitionBy("_part").orderBy("_rowid"))
    filled = ranged.withColumn("_part", part).withColumn(name, here).join(F.broadcast(before), F.col("_part") == F.col("_at"))
    return filled.select(*df.columns, F.coalesce(name, "_before").alias(name))


def number_bounded(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Prepend ``name`` = 1..N in ``order`` for a result whose row count is bounded by design."""
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("long").alias(name), *df.columns)
