"""Receipt lines in their true month: repair misread sale dates, then report revenue month by month.

Cleaning reads a date such as 05/03/2024 month first, although some tills write the day first.
Lines are written in the order of sale, so the lines around such a date tell which reading is
meant. The monthly report builds on the repaired dates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import drop_exact_copies, sum_or_zero
from tablewright.operators.ordering import with_last_known
from tablewright.plans.sales import CLEAN_COLUMNS, tidy_lines
from tablewright.session import materialize, new_output_dir
from tablewright.sources.store import TableStore
from tablewright.sources.tables import STORE_RECEIPTS, read_table

DATED_LINES, MONTHLY_SALES = "dated_lines", "monthly_sales"
#: The columns that tell the groups of each level apart, apart from the month.
LEVELS = {"total": [], "branch": ["branch", "branch_city"], "category": ["branch", "branch_city", "category"]}
GROUP = ["level", "sale_month", *LEVELS["category"]]


def day_first_reading(typed: Column) -> Column:
    """The other date that a text such as 05/03/2024 may mean; null for a text with one reading."""
    first, second = (F.regexp_extract(typed, r"^(\d{1,2})/(\d{1,2})/\d{4}$", i).try_cast("int") for i in (1, 2))
    return F.when((first <= 12) & (second <= 12) & (first != second), F.try_to_date(typed, "d/M/yyyy"))


def repair_dates(receipts: DataFrame) -> DataFrame:
    """The cleaned lines with ``sale_date`` repaired, the text as ``typed_date`` and the first reading as ``read_date``.

    A date with two readings takes the one fewer days away from the nearest earlier line with
    one reading, or from the first such line if none is earlier. Month first stays on a tie, and
    where no line has one reading.
    """
    lines = drop_exact_copies(receipts, order_col="line_no").withColumn("typed_date", F.col("sale_date"))
    lines = tidy_lines(lines, also=("typed_date",)).withColumnRenamed("sale_date", "read_date")
    lines = lines.withColumn("_other", day_first_reading(F.col("typed_date")))
    order = [F.col(c).asc_nulls_last() for c in ("line_no", "sale_id", "typed_date")]
    lines = with_last_known(lines, order, F.when(F.col("_other").isNull(), F.col("read_date")), "_near")
    certain = lines.where("_other IS NULL AND read_date IS NOT NULL AND line_no IS NOT NULL")
    first = certain.agg(F.min(F.struct("line_no", "sale_id", "typed_date", "read_date"))["read_date"]).first()[0]
    near = F.coalesce("_near", F.lit(first).cast("date"))
    away = lambda date: F.abs(F.date_diff(date, near))
    repaired = F.when(away("_other") < away("read_date"), F.col("_other")).otherwise(F.col("read_date"))
    return lines.withColumn("sale_date", repaired).select(*CLEAN_COLUMNS, "typed_date", "read_date")


def store_dated_lines(spark: SparkSession, receipts: DataFrame, store_root: str) -> DataFrame:
    """Store the cleaned lines with their repaired dates; returns the stored table."""
    store = TableStore(spark, store_root)
    store.publish({DATED_LINES: repair_dates(receipts)}, [DATED_LINES])
    return store.read(DATED_LINES)


def sales_date_repair_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, read and repaired date of every cleaned receipt line."""
    stored = store_dated_lines(spark, read_table(spark, folder, STORE_RECEIPTS), new_output_dir(spark, "dated_lines"))
    return stored.select("line_no", "sale_id", "typed_date", "read_date", "sale_date")


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Lines and revenue per month in all, per branch, and per category of each branch, beside the year before.

    ``lines`` are cleaned lines with true dates; of several with one ``sale_id`` the last one counts.
    """
    columns = ["sale_date", *LEVELS["category"], "total"]
    latest = lines.groupBy("sale_id").agg(F.max_by(F.struct(*columns), "line_no").alias("line")).select("line.*")
    month = F.trunc("sale_date", "month").alias("sale_month")
    # the levels above are summed from the finest one, so each line is grouped once
    finest = materialize(latest.groupBy(month, *LEVELS["category"]).agg(F.count(F.lit(1)).alias("lines"), sum_or_zero("total").alias("revenue")))

    def level(name: str, by: list[str]) -> DataFrame:
        sums = finest.groupBy("sale_month", *by).agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("double").alias("revenue"))
        group = [F.col(c) if c in by else F.lit(None).cast("string").alias(c) for c in LEVELS["category"]]
        return sums.select(F.lit(name).alias("level"), "sale_month", *group, "lines", "revenue")

    report = materialize(reduce(DataFrame.union, [level(name, by) for name, by in LEVELS.items()]))
    before = report.select(F.add_months("sale_month", 12).alias("_sale_month"), *[F.col(c).alias(f"_{c}") for c in GROUP if c != "sale_month"],
                           F.col("revenue").alias("revenue_year_before"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GROUP if c != "sale_month"]
    joined = report.join(before, reduce(Column.__and__, same, F.col("sale_month") == F.col("_sale_month")), "left")
    return joined.select(*GROUP, "lines", "revenue", "revenue_year_before")


def report_monthly_sales(spark: SparkSession, lines: DataFrame, store_root: str) -> DataFrame:
    """Store the monthly report in place of the earlier one; returns the stored table."""
    store = TableStore(spark, store_root)
    store.publish({MONTHLY_SALES: monthly_sales(lines)}, [MONTHLY_SALES])
    store.keep_newest(1)
    return store.read(MONTHLY_SALES)


def sales_monthly_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report of all receipts, by repaired dates."""
    return report_monthly_sales(spark, repair_dates(read_table(spark, folder, STORE_RECEIPTS)), new_output_dir(spark, "monthly_sales"))
