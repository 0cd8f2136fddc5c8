"""Key lookups: replace descriptive attributes with the key of the matching dimension row.

Matching is null-safe (null matches null), so a null attribute gets the key of the null
member. A lookup never changes the number of fact rows: dimensions are unique on their
attributes by construction. Dimensions are broadcast when a measurement shows they are small;
beyond that the join is a regular shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension (rows, and bytes of data) that is shipped to every task instead of
# shuffling the fact. It passes through the driver each time, so a job of several loads adds them up.
BROADCAST_DIMENSION_ROWS = 2_000_000
BROADCAST_DIMENSION_BYTES = 64 * 1024 * 1024


def _data_bytes(df: DataFrame) -> Column:
    """Bytes of data in a row: text and binary by their length, other values as 8 bytes."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, (T.StringType, T.BinaryType))
        else F.lit(8)
        for f in df.schema.fields
    ]
    return reduce(lambda a, b: a + b, sizes, F.lit(0)).cast("long")


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_DIMENSION_ROWS, max_bytes: int = BROADCAST_DIMENSION_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes of data.

    Both are measured in one aggregation over ``df``, not estimated from statistics.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def fits_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_DIMENSION_ROWS, max_bytes: int = BROADCAST_DIMENSION_BYTES
) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of data (one aggregation)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_data_bytes(df)).alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def attach_key(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    pairs: Sequence[tuple[str, str]],
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``fact_col <=> dim_col`` for each pair and add ``key``.

    ``broadcast`` forces the strategy; by default the dimension is counted and broadcast when
    small.
    """
    renamed = dim.select(
        F.col(key).alias(key), *[F.col(d).alias(f"_lk{i}") for i, (_, d) in enumerate(pairs)]
    )
    if broadcast is None:
        renamed = broadcast_if_small(renamed)
    elif broadcast:
        renamed = F.broadcast(renamed)
    cond = reduce(
        lambda a, b: a & b, [F.col(f).eqNullSafe(F.col(f"_lk{i}")) for i, (f, _) in enumerate(pairs)]
    )
    joined = fact.join(renamed, cond, "left")
    return joined.drop(*[f"_lk{i}" for i in range(len(pairs))])
