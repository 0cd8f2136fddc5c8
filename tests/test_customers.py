"""United customers against reference SQL and on made-up entries."""

import pytest

from tablewright.plans import customers, sales_sql
from tablewright.sources.store import TableStore
from tests.oracle import assert_same_rows


def test_matches_reference_sql(spark, small_folder):
    assert_same_rows(customers.sales_customer_master_query(spark, small_folder), sales_sql.UNITED_CUSTOMERS_SQL, small_folder)


def test_matches_reference_sql_on_odd_rows(spark, odd_folder):
    assert_same_rows(customers.sales_customer_master_query(spark, odd_folder), sales_sql.UNITED_CUSTOMERS_SQL, odd_folder)


def test_made_up_entries(spark, scratch):
    entries = [
        (1, "Ann", None, "Retail"), (2, "Ann", "ann@x", "Retail"), (3, "Ann B.", " ANN@x ", "Online"),  # one customer
        (4, "Bo", "bo@x", "Retail"), (5, "Bo", "bo@y", "Retail"), (6, "Bo", " ", "Retail"), (7, "Bo", None, "Retail"),  # three
        (8, "Bo", None, "Online"), (9, None, None, None), (10, None, "", None), (11, "bo", None, "Retail"),
    ]
    united = {2: 1, 3: 1, 7: 6, 10: 9}
    star = {
        "customers": spark.createDataFrame(entries, "id_customer bigint, customer_name string, customer_email string, customer_type string"),
        "sales_fact": spark.createDataFrame([(i, 10.0 * i) for i in (1, 3, 3, 6, 7, 11)], "id_customer bigint, total double"),
    }
    rows = {r["id_customer"]: tuple(r)[1:] for r in customers.unite_customers(spark, star, scratch).collect()}
    assert set(rows) == {i for i, *_ in entries} - set(united)
    assert rows[1] == ("Ann", "ann@x", "Retail", 3, 3, pytest.approx(70.0)) and rows[6] == ("Bo", None, "Retail", 2, 2, pytest.approx(130.0))
    assert rows[9] == (None, None, None, 2, 0, 0.0)
    mapped = {r["id_customer"]: r["id_united"] for r in TableStore(spark, scratch).read(customers.CUSTOMER_MAP).collect()}
    assert mapped == {i: united.get(i, i) for i, *_ in entries}
