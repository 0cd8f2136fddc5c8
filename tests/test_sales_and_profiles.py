import pytest
from pyspark.sql import functions as F

from tablewright.plans import sales


def test_title_and_dates_on_made_up_lines(spark):
    rows = [("V1-1", "07/05/2023", "Ann", None, "Retail", "  o'brien-SQUARE ", "X", "s", "p", "c", 10.0, 2, 0.5,
             " cASH", 1),
            ("V1-1", "07/05/2023", "Ann", None, "Retail", "  o'brien-SQUARE ", "X", "s", "p", "c", 10.0, 2, 0.5,
             " cASH", 7),
            ("V2-1", "25/12/2023", "Bo", "b@x", "Retail", "x", "X", "s", "p", "c", 1.0, 1, 0.0, "Card", 3)]
    schema = ("sale_id string, sale_date string, customer_name string, customer_email string, customer_type string, "
              "branch string, branch_city string, seller string, product string, category string, unit_price double, "
              "quantity bigint, discount_rate double, payment_method string, line_no bigint")
    clean = {r["sale_id"]: r for r in sales.clean_sales(spark.createDataFrame(rows, schema)).collect()}
    assert len(clean) == 2 and clean["V1-1"]["line_no"] == 1
    assert clean["V1-1"]["branch"] == "O'Brien-Square" and clean["V1-1"]["payment_method"] == " cash"
    assert str(clean["V1-1"]["sale_date"]) == "2023-07-05" and str(clean["V2-1"]["sale_date"]) == "2023-12-25"
    assert clean["V1-1"]["total"] == pytest.approx(10.0)


def test_approximate_answers_are_close(spark, small_folder):
    clean = sales.read_clean(spark, small_folder)
    est = sales.approx_distinct_customers(clean).collect()[0]
    exact_c = clean.select("customer_name", "customer_email", "customer_type").distinct().count()
    exact_e = clean.where(F.col("customer_email").isNotNull()).select("customer_email").distinct().count()
    assert abs(est["customers"] - exact_c) <= 0.05 * exact_c and abs(est["emails"] - exact_e) <= 0.05 * exact_e
    assert est["lines"] == clean.count()
