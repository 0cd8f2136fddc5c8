"""Rows that a job must refuse, keep or classify. All values are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators.aggregates import crosstab_counts
from tablewright.plans import bookings, hr, sales
from tablewright.sources.tables import CRUISE_BOOKINGS, STAFF_ROSTER, STORE_RECEIPTS, read_table


def test_sale_date_classes(spark):
    written = {
        "2024-05-06": "iso", "05/25/2024": "month_first", "25/5/2024": "day_first", "05/05/2024": "ambiguous", "13/14/2024": "unreadable",
        "soon": "unreadable", None: "unreadable"}
    for text, kind in written.items():
        rows = sales.sale_date_formats(spark.createDataFrame([(text,)], "sale_date string")).collect()
        assert [tuple(r) for r in rows] == [(kind, 1)], text


@pytest.mark.parametrize("answer", [sales.top_branches_by_revenue, sales.approx_distinct_customers])
def test_an_unreadable_sale_date_fails_answers_that_ignore_dates(spark, small_folder, answer):
    receipts = read_table(spark, small_folder, STORE_RECEIPTS).limit(20).withColumn("sale_date", F.lit("soon"))
    with pytest.raises(Exception, match="unreadable sale_date"):
        answer(sales.clean_sales(receipts)).collect()


def test_quartiles_of_nothing_have_four_rows(spark, small_folder):
    rows = bookings.lead_time_quartiles(read_table(spark, small_folder, CRUISE_BOOKINGS).limit(0)).collect()
    assert [r["bookings"] for r in rows] == [0, 0, 0, 0]


def test_a_long_active_flag_does_not_fit(spark, small_folder):
    contract = next(c for c in hr.hr_contracts() if c.name == "employees")
    roster = read_table(spark, small_folder, STAFF_ROSTER).limit(5).withColumn("active", F.lit("Yes"))
    assert any("active" in str(rule) and roster.where(rule).count() == 5 for rule in contract.row_rules["type_fit"] if "active" in str(rule))


def test_crosstab_fills_every_pair(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), ("c", None), (None, "z")], "r string, c string")
    got = {(r[0], r[1]): r[2] for r in crosstab_counts(rows, "r", "c").collect()}
    assert got == {(r, c): {("a", "x"): 2, ("b", "y"): 1}.get((r, c), 0) for r in "abc" for c in "xyz"}
