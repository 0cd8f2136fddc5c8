"""Exact quantiles, per group or overall, that stay distributed.

Values are first counted per (group, value) with map-side partial aggregation, so a hot group
with many copies of few values shrinks before any shuffle; the counts are checkpointed, so the
input is scanned once. The counted values are then range-partitioned on (group, value), in as many
partitions as they need: a group with many distinct values spans several partitions instead of
landing whole in one task. Each row learns how many values precede it from a running sum inside
its partition plus a per-partition offset (one small row per partition and group). The values at
the two ranks around each requested position are then interpolated linearly between closest
ranks, as in ``numpy.quantile``'s default method: position = p * (n - 1).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import materialize


# Counted values that one task sorts.
ROWS_PER_PARTITION = 1_000_000


def _prob_name(p: float) -> str:
    return "q_" + format(p, "g").replace(".", "_").replace("-", "m")


def _ranked(counted: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Each value with the first and last rank of its rows within the group, from 0, and the group's rows ``_n``."""
    group = Window.partitionBy(*by)
    last = F.sum("_w").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return counted.select(*by, value, (last - F.col("_w")).alias("_first"), (last - 1).alias("_last"), F.sum("_w").over(group).alias("_n"))


def _ranked_by_range(counted: DataFrame, by: Sequence[str], value: str, parts: int) -> DataFrame:
    """The same for more values than one task should sort: ranks within a range, plus the rows of earlier ranges."""
    order = [F.col(b).asc_nulls_last() for b in by] + [F.col(value).asc()]
    ranged = materialize(counted.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part", *by).agg(F.sum("_w").alias("_pw")).select(
        F.col("_part").alias("_o_part"),
        *[F.col(b).alias(f"_o_{i}") for i, b in enumerate(by)],
        F.coalesce(F.sum("_pw").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_pw").over(Window.partitionBy(*by)).alias("_total"),
    )
    join_on = [F.col("_part") == F.col("_o_part")] + [F.col(b).eqNullSafe(F.col(f"_o_{i}")) for i, b in enumerate(by)]
    off = F.col("_off")
    return _ranked(ranged, ["_part", *by], value).join(offsets, join_on).select(
        *by, value, (off + F.col("_first")).alias("_first"), (off + F.col("_last")).alias("_last"), F.col("_total").alias("_n"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per group (``by`` columns, null a group of its own) with ``n`` and one column per p.

    With ``weight``, each row stands for that many equal ones.

    ``n`` counts the non-null values; a quantile is null when ``n`` is 0 (such groups only
    appear when ``by`` is empty, as a single row). Column names default to ``q_0_5`` etc.
    """
    names = list(names) if names is not None else [_prob_name(p) for p in probs]
    by = list(by)
    v = F.col(value)
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = df.where(v.isNotNull()).groupBy(*by, value).agg(rows.alias("_w"))
    if weight is None:  # stored once, since it is counted first and a sort by range reads its input twice
        counted = materialize(counted)
    parts = -(-counted.count() // ROWS_PER_PARTITION)
    ranked = _ranked(counted, by, value) if parts <= 1 else _ranked_by_range(counted, by, value, parts)

    n1 = F.col("_n") - 1
    picks, finals = [], []
    hit_any = F.lit(False)
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * n1
        lo, hi = F.floor(pos), F.ceil(pos)
        hit_lo = (F.col("_first") <= lo) & (lo <= F.col("_last"))
        hit_hi = (F.col("_first") <= hi) & (hi <= F.col("_last"))
        hit_any = hit_any | hit_lo | hit_hi
        picks += [
            F.max(F.when(hit_lo, F.col(value))).alias(f"_lo_{name}"),
            F.max(F.when(hit_hi, F.col(value))).alias(f"_hi_{name}"),
            F.max(pos - lo).alias(f"_fr_{name}"),
        ]
    picked = ranked.where(hit_any).groupBy(*by).agg(F.max("_n").alias("n"), *picks)
    for name in names:
        a, b, fr = F.col(f"_lo_{name}").cast("double"), F.col(f"_hi_{name}").cast("double"), F.col(f"_fr_{name}")
        finals.append(F.when(fr == 0, a).otherwise(a + (b - a) * fr).alias(name))
    result = picked.select(*by, F.col("n").cast("long").alias("n"), *finals)
    if not by:
        # an empty input still answers with one row: n = 0 and null quantiles
        result = _one_row(df, result, names)
    return result


def _one_row(df: DataFrame, result: DataFrame, names: Sequence[str]) -> DataFrame:
    """Guarantee a single row for an overall quantile, even over an empty input."""
    spark = df.sparkSession
    base = spark.range(1).select(F.lit(1).alias("_k"))
    joined = base.join(result.withColumn("_k", F.lit(1)), "_k", "left")
    return joined.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), *[F.col(nm) for nm in names]
    )


def quantile_values(df: DataFrame, value: str, probs: Sequence[float], weight: str | None = None) -> list[float | None]:
    """Overall exact quantiles as Python numbers (a handful of values reaches the driver)."""
    names = [f"_p{i}" for i in range(len(probs))]
    row = exact_quantiles(df, value, probs, names=names, weight=weight).collect()[0]
    return [row[n] for n in names]


def quantile_label(col: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label values by inner quantile edges, right-closed: ``value <= edges[1]`` is the first label.

    ``edges`` are e0..ek (minimum to maximum); the minimum belongs to the first bin, equal
    values always share a bin and null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    if all(e is None for e in edges):  # there are no values to label
        return F.lit(None).cast("string")
    if any(e is None or (isinstance(e, float) and math.isnan(e)) for e in edges):
        raise ValueError("quantile edges are undefined")
    if len(set(edges)) != len(edges):
        raise ValueError(f"quantile edges are not distinct: {list(edges)}")
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges[1:-1], labels[:-1]):
        expr = expr.when(c <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
