"""Bookings as a stream: continuous cleaning, running income per ship and per booking month.

``clean_stream`` parses the two dates of each arriving booking (a value that does not read
fails the stream) and drops a row when an equal row, all twenty columns with nulls equal, was
already emitted, however long ago: the de-duplication state holds every distinct row seen.
The state lies on disk in RocksDB, with checkpointed snapshots.

The running totals read the cleaned output as a stream of their own and keep one row per ship
or per booking month; a late booking updates the month it belongs to, however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import parse_date
from tablewright.plans.bookings import BOOKING_COLUMNS, DATE_FORMAT
from tablewright.session import new_output_dir
from tablewright.sources.tables import CRUISE_BOOKINGS
from tablewright.streaming.runner import read_table_stream, run_available
from tablewright.streaming.totals import merge_into_store, read_totals


def clean_stream(raw: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Streaming cleaning: parse dates, then drop rows equal to any row already emitted."""
    parsed = raw.withColumns({
        "travel_date": parse_date("travel_date", date_format, what="travel_date"),
        "booking_date": parse_date("booking_date", date_format, what="booking_date"),
    })
    return parsed.dropDuplicates().select(*BOOKING_COLUMNS)


def run_clean(spark: SparkSession, raw: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append cleaned bookings to the Parquet folder ``out``; returns what is stored there."""
    writer = clean_stream(raw).writeStream.format("parquet").option("path", out).outputMode("append")
    run_available(writer, checkpoint)
    return spark.read.parquet(out)


def read_clean_output(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned output folder as a stream (only rows of committed batches are read)."""
    return spark.readStream.schema(spark.read.parquet(out).schema).parquet(out)


def income_by_ship_stream(clean: DataFrame) -> DataFrame:
    return clean.groupBy("ship").agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        F.sum("income").cast("double").alias("income"),
    )


def monthly_income_stream(clean: DataFrame) -> DataFrame:
    """Totals per booking month, however late a booking arrives: the state is one row per month."""
    month = F.date_trunc("month", F.col("booking_date").cast("timestamp"))
    return (
        clean.withColumn("_month", month)
        .groupBy("_month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("bookings"),
            F.sum("passengers").cast("long").alias("passengers"),
            F.sum("income").cast("double").alias("income"),
        )
        .select(F.col("_month").cast("date").alias("booking_month"), "bookings", "passengers", "income")
    )


def run_totals(spark: SparkSession, totals: DataFrame, keys: list[str], root: str, checkpoint: str) -> DataFrame:
    """Keep ``totals`` (an update-mode aggregation) in the store at ``root``; returns the stored table."""
    writer = totals.writeStream.outputMode("update").foreachBatch(merge_into_store(root, keys))
    run_available(writer, checkpoint)
    return read_totals(spark, root)


def _clean_into(spark: SparkSession, folder: str, work: str) -> str:
    out = f"{work}/clean"
    run_clean(spark, read_table_stream(spark, folder, CRUISE_BOOKINGS), out, f"{work}/checkpoints/clean")
    return out


def bookings_stream_clean_query(spark: SparkSession, folder: str) -> DataFrame:
    work = new_output_dir(spark, "bookings_stream")
    return spark.read.parquet(_clean_into(spark, folder, work))


def bookings_stream_income_by_ship_query(spark: SparkSession, folder: str) -> DataFrame:
    work = new_output_dir(spark, "bookings_stream")
    clean = read_clean_output(spark, _clean_into(spark, folder, work))
    return run_totals(spark, income_by_ship_stream(clean), ["ship"], f"{work}/income_by_ship",
                      f"{work}/checkpoints/income_by_ship")


def bookings_stream_monthly_income_query(spark: SparkSession, folder: str) -> DataFrame:
    work = new_output_dir(spark, "bookings_stream")
    clean = read_clean_output(spark, _clean_into(spark, folder, work))
    return run_totals(spark, monthly_income_stream(clean), ["booking_month"], f"{work}/monthly_income",
                      f"{work}/checkpoints/monthly_income")
