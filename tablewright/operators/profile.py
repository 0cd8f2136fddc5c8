"""Profiling a raw table before it is cleaned.

Everything per column is computed in as few scans as possible: per-column counts share one
aggregate, and category frequencies are an unpivot followed by one grouped count. Duplicates are
counted by hashes of the rows, so no task holds whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.dedup import duplicate_totals
from tablewright.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)

PROFILE_SCHEMA = "metric string, column_name string, value_text string, count bigint"


def type_name(dt: T.DataType) -> str:
    """Lower-case Spark type name: ``string``, ``double``, ``bigint``, ``date``."""
    return dt.simpleString()


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: ``table_name``, ``rows``, ``columns``."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.lit(len(df.columns)).cast("long").alias("columns"),
    )


def column_info(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: ordinal, Spark type, non-null and null counts, from one aggregate."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    )
    cells = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("long").alias("ordinal"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"_nn{i}").cast("long").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).cast("long").alias("nulls"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*cells)).alias("_c")).select(
        "table_name", "_c.*"
    )


def distinct_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Exact number of distinct non-null values per column (one aggregate; Spark expands it per column)."""
    counts = df.agg(*[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(df.columns)])
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("long").alias("distinct_values"))
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*cells)).alias("_c")).select(
        "table_name", "_c.*"
    )


def value_frequencies(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """Rows per (column_name, value_text), null a value of its own; one pass for all columns."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value_text")) for c in columns])
    )
    exploded = df.select(cells.alias("_c"), w.alias("_w"))
    return exploded.groupBy(F.col("_c.column_name").alias("column_name"), F.col("_c.value_text").alias("value_text")).agg(
        F.sum("_w").cast("long").alias("rows")
    )


def profile_report(df: DataFrame, frequency_columns: Sequence[str]) -> DataFrame:
    """Profile rows ``(metric, column_name, value_text, count)`` of a raw table.

    Metrics: ``rows``; ``columns``; ``duplicates`` (surplus identical copies: three equal rows
    count 2); per column ``nulls`` and ``type`` (type name in ``value_text``); per listed column
    and value, null included, ``frequency``.
    """
    spark: SparkSession = df.sparkSession
    totals = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]).crossJoin(duplicate_totals(df))
    null_str = F.lit(None).cast("string")
    metric_cells = [
        F.struct(F.lit("rows").alias("metric"), null_str.alias("column_name"), null_str.alias("value_text"),
                 F.col("rows_before").alias("count")),
        F.struct(F.lit("duplicates").alias("metric"), null_str.alias("column_name"), null_str.alias("value_text"),
                 F.col("removed").alias("count")),
    ] + [
        F.struct(F.lit("nulls").alias("metric"), F.lit(c).alias("column_name"), null_str.alias("value_text"),
                 F.col(f"_n{i}").alias("count"))
        for i, c in enumerate(df.columns)
    ]
    from_totals = totals.select(F.explode(F.array(*metric_cells)).alias("_m")).select("_m.*")
    frequencies = value_frequencies(df, frequency_columns).select(
        F.lit("frequency").alias("metric"), "column_name", "value_text", F.col("rows").alias("count")
    )
    constants = spark.createDataFrame(
        [("columns", None, None, len(df.columns))]
        + [("type", f.name, type_name(f.dataType), None) for f in df.schema.fields],
        PROFILE_SCHEMA,
    )
    return from_totals.unionByName(frequencies).unionByName(constants)


def numeric_summary(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, std (sample), min, exact p25/p50/p75 and max of each numeric column.

    Moments come from one aggregate; quantiles from one distributed exact-quantile pass over
    the unpivoted values.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame(
            [], "table_name string, column_name string, count bigint, mean double, std double, min double, "
                "p25 double, p50 double, p75 double, max double")
    moments = df.agg(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.col(c)).cast("long").alias("count"),
            F.avg(F.col(c)).cast("double").alias("mean"),
            F.stddev_samp(F.col(c)).cast("double").alias("std"),
            F.min(F.col(c)).cast("double").alias("min"),
            F.max(F.col(c)).cast("double").alias("max"),
        ).alias(f"_m{i}")
        for i, c in enumerate(cols)
    ])
    moments = moments.select(F.explode(F.array(*[F.col(f"_m{i}") for i in range(len(cols))])).alias("_m")).select("_m.*")
    values = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_v")
    ).select("_v.*")
    quartiles = exact_quantiles(values, "value", [0.25, 0.5, 0.75], by=["column_name"], names=["p25", "p50", "p75"])
    joined = moments.join(quartiles.drop("n"), "column_name", "left")
    return joined.select(
        F.lit(table_name).alias("table_name"), "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )
