"""Input tables: one Parquet file (or folder) per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAFF_ROSTER = "staff_roster"
STAFF_ROSTER_UPDATE = "staff_roster_update"
CRUISE_BOOKINGS = "cruise_bookings"
STORE_RECEIPTS = "store_receipts"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet carries the schema, filters and projections push down."""
    return spark.read.parquet(table_path(folder, name))
