"""Sales contract, nightly occupancy and products bought together, on rows made up for the test and on the small tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.plans import bookings, sales


def test_each_sales_rule_counts_its_violations(spark, small_folder):
    star = sales.sales_star(sales.read_clean(spark, small_folder))
    before = {(r[0], r[1]): r[2] for r in sales.star_violations(star).collect()}
    assert len(before) == 16 and before["sales_fact", "foreign_key"] == 0
    top = star["branches"].agg(F.max("id_branch")).first()[0]
    branch = star["branches"].where(F.col("id_branch") == 1)
    lines = star["sales_fact"].limit(1)
    broken = {
        **star,
        "branches": star["branches"].unionByName(branch).unionByName(branch.withColumn("branch", F.lit(None).cast("string")).withColumn("id_branch", F.lit(top + 1))),
        "products": star["products"].withColumn("more", F.lit(1)),
        "sales_fact": star["sales_fact"].unionByName(lines.withColumns({"sale_id": F.lit("made-up"), "id_branch": F.lit(top + 9), "quantity": F.lit(0).cast("long")})),
    }
    after = {(r[0], r[1]): r[2] for r in sales.star_violations(broken).collect()}
    changed = {k: after[k] - before[k] for k in before if after[k] != before[k]}
    assert changed.pop(("branches", "unique_name")) in (1, 2)
    assert changed == {
        ("branches", "primary_key"): 2, ("branches", "not_null"): 1, ("products", "columns"): 1,
        ("sales_fact", "foreign_key"): 1, ("sales_fact", "lower_bound"): 1}


def test_nightly_occupancy_adds_up(spark, small_folder):
    rows = bookings.ship_nightly_occupancy_query(spark, small_folder).collect()
    clean = [r for r in bookings.read_clean(spark, small_folder).collect() if (r["nights"] or 0) >= 1]
    expected = {}
    for r in clean:
        for i in range(r["nights"]):
            at = expected.setdefault((r["ship"], r["ship_cabins"], r["travel_date"] + datetime.timedelta(i)), [0, 0, 0])
            for k, n in enumerate((1, r["cabins"] or 0, r["passengers"] or 0)):
                at[k] += n
    assert {(r["ship_name"], r["total_cabins"], r["night"]): [r["bookings"], r["cabins_booked"], r["passengers"]] for r in rows} == expected
    assert all(r["free_cabins"] == r["total_cabins"] - r["cabins_booked"] for r in rows)


def test_products_bought_together(spark):
    lines = [("T-1-1", "b", 1), ("T-1-2", "a", 2), ("T-1-3", "a", 3), ("T-2-1", "a", 4), ("T-2-2", "x", 5), ("T-2-2", "b", 6), ("lone", "c", 7), ("T-3-1", None, 8)]
    got = sales.products_bought_together(spark.createDataFrame(lines, "sale_id string, product string, line_no long")).collect()
    assert [tuple(r)[:5] for r in got] == [("a", "b", 2, 2, 2)] and got[0]["lift"] == pytest.approx(2 * 4 / 4)
    assert sales.products_bought_together(spark.createDataFrame([], "sale_id string, product string, line_no long")).count() == 0
