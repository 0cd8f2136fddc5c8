"""Repaired sale dates and the monthly report, against reference SQL and on made-up lines."""

import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.operators.ordering import with_last_known
from tablewright.plans import sale_months, sales, sales_sql
from tests.oracle import assert_same_rows


def test_repaired_dates_match_reference_sql(spark, small_folder):
    assert_same_rows(sale_months.sales_date_repair_query(spark, small_folder), sales_sql.DATED_LINES_SQL, small_folder)


def test_monthly_report_matches_reference_sql(spark, small_folder):
    assert_same_rows(sale_months.sales_monthly_report_query(spark, small_folder), sales_sql.MONTHLY_SALES_SQL, small_folder)


def test_monthly_levels_add_up_on_odd_rows(spark, odd_folder):
    rows = sale_months.sales_monthly_report_query(spark, odd_folder).collect()
    assert len({tuple(r)[:5] for r in rows}) == len(rows)
    months = {}
    for r in rows:
        lines, revenue = months.setdefault(r["sale_month"], {}).get(r["level"], (0, 0.0))
        months[r["sale_month"]][r["level"]] = (lines + r["lines"], revenue + r["revenue"])
    for levels in months.values():
        assert all(v == pytest.approx(levels["total"]) for v in levels.values()) and len(levels) == 3


def receipts(spark, typed):
    """Made-up lines with these dates, numbered from 1; all else is the same."""
    rows = [(f"S-{i}", t, "Ann", None, "Retail", "North", "Lima", "Bo", "Pen", None, 2.0, 3, 0.0, "cash", i) for i, t in enumerate(typed, 1)]
    return spark.createDataFrame(rows, sales.RECEIPT_SCHEMA)


@pytest.mark.parametrize("typed, expected", [
    # before the first sure date its own date decides, later the sure line before
    (["05/03/2024", "2024-03-04", "5/3/2024", "03/05/2024", None, "04/06/2024"], ["2024-03-05", "2024-03-04", "2024-03-05", "2024-03-05", None, "2024-04-06"]),
    (["05/03/2024", "3/5/2024"], ["2024-05-03", "2024-03-05"]),  # no sure date at all
    (["13/02/2024", "02/03/2024", "03/03/2024"], ["2024-02-13", "2024-02-03", "2024-03-03"]),
    (["2024-02-17", "02/03/2024"], ["2024-02-17", "2024-02-03"]),  # 14 days back, 15 days on
    ([], []),
])
def test_nearest_sure_date_decides(spark, typed, expected):
    rows = sale_months.repair_dates(receipts(spark, typed)).orderBy("line_no").collect()
    assert [r["sale_date"] and str(r["sale_date"]) for r in rows] == expected


def test_a_corrected_line_counts_once(spark, scratch):
    lines = sale_months.repair_dates(receipts(spark, ["2023-03-01", "2024-03-01", "2024-03-09"]))
    lines = lines.withColumn("sale_id", F.when(F.col("line_no") > 1, "S-2").otherwise("S-1"))
    for _ in range(2):  # a second run replaces the report
        rows = sale_months.report_monthly_sales(spark, lines, scratch).where("level = 'total'").orderBy("sale_month").collect()
        assert [tuple(r)[1:2] + tuple(r)[5:] for r in rows] == [(datetime.date(2023, 3, 1), 1, 6.0, None), (datetime.date(2024, 3, 1), 1, 6.0, 6.0)]


def test_last_known_value_crosses_partitions(spark):
    # long stretches without a value, so whole partitions have none
    rows = [(i, i if i % 700 == 3 else None) for i in range(3000)]
    out = with_last_known(spark.createDataFrame(rows, "n long, v long").repartition(5), [F.col("n").asc()], F.col("v"), "last")
    assert {r["n"]: r["last"] for r in out.collect()} == {i: None if i < 3 else 3 + (i - 3) // 700 * 700 for i, _ in rows}
