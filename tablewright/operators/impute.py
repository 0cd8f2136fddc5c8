"""Filling missing values with exact medians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.lookup import broadcast_if_small
from tablewright.operators.quantiles import exact_quantiles, quantile_values
from tablewright.session import materialize


def fill_with_group_median(
    df: DataFrame,
    value: str,
    group: str,
    source: str | None = None,
    fallback: bool = True,
    group_label: str = "group",
) -> DataFrame:
    """Fill nulls of ``value`` with the exact median of the non-null values of the row's group.

    Rows whose group is null, or whose group has no value at all, get no group median. With
    ``fallback`` they then take the exact median of the whole column *after* the group fill,
    imputed values included; without any value they stay null. With ``source`` set, a column of
    that name tells where a missing value's fill came from: ``group_label`` for a group median,
    ``'overall'`` for every other missing value; rows that were not missing get null.

    ``df`` is counted once, as rows per group and value. Both medians come from that table: for the
    second one, each group's missing values count as the group's median.
    """
    counts = materialize(df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows")))
    medians = exact_quantiles(counts.where(F.col(group).isNotNull()), value, [0.5], by=[group], names=["_gm"], weight="_rows")
    medians = materialize(medians.select(F.col(group).alias("_g"), "_gm"))
    missing = F.col(value).isNull()
    filled = F.coalesce(F.col(value), F.col("_gm"))
    if fallback:
        after = counts.join(medians, F.col(group) == F.col("_g"), "left").select(filled.alias(value), "_rows")
        filled = F.coalesce(filled, F.lit(quantile_values(after, value, [0.5], weight="_rows")[0]).cast("double"))
    columns = {value: filled}
    if source:
        columns[source] = F.when(missing, F.when(F.col("_gm").isNotNull(), F.lit(group_label)).otherwise(F.lit("overall")))
    return df.join(broadcast_if_small(medians), F.col(group) == F.col("_g"), "left").withColumns(columns).drop("_g", "_gm")
