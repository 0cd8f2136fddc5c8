"""One entry per real customer: unites the several entries that one customer has in the sales star.

The customer dimension has a row for every way in which a customer was written down: with an
email, with the same email in upper case, without one. Rows with the same email are one customer.
A row without email joins the customer who has one and was also written down under that name
and type, if only one such customer exists; if there are several, nothing tells them apart, and
the rows without email stay a customer of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import strip_text
from tablewright.operators import sum_or_zero
from tablewright.operators.lookup import broadcast_if_small
from tablewright.plans import sales
from tablewright.session import materialize, new_output_dir
from tablewright.sources.store import TableStore

CUSTOMERS, CUSTOMER_MAP = "united_customers", "customer_map"
IDENTITY = ["email", "name", "type"]


def customer_map(dimension: DataFrame) -> DataFrame:
    """Every row of the customer dimension with ``id_united``, the smallest key of its customer, and the tidied ``email``.

    Emails are compared without surrounding white space and in lower case, names and types exactly;
    a blank email counts as none.
    """
    email = F.lower(strip_text("customer_email"))
    rows = dimension.select("id_customer", F.when(email != "", email).alias("own_email"),
                            F.col("customer_name").alias("name"), F.col("customer_type").alias("type"))
    named = rows.where(F.col("own_email").isNotNull()).groupBy(F.col("name").alias("_name"), F.col("type").alias("_type")).agg(
        F.min("own_email").alias("_first"), F.max("own_email").alias("_last"))
    only = materialize(named.where(F.col("_first") == F.col("_last")).drop("_last"))
    same = F.col("own_email").isNull() & F.col("name").eqNullSafe(F.col("_name")) & F.col("type").eqNullSafe(F.col("_type"))
    rows = rows.join(broadcast_if_small(only), same, "left").withColumn("email", F.coalesce("own_email", "_first"))
    # an email alone tells who it is; without one, name and type do
    apart = [F.when(F.col("email").isNull(), F.col(c)).alias(c) for c in ("name", "type")]
    rows = materialize(rows.select("id_customer", "email", *apart))
    united = rows.groupBy(*IDENTITY).agg(F.min("id_customer").alias("id_united"))
    united = united.select("id_united", *[F.col(c).alias(f"_{c}") for c in IDENTITY])
    known = rows.where(F.col("email").isNotNull()).join(united.where(F.col("_email").isNotNull()), F.col("email") == F.col("_email"))
    unknown = rows.where(F.col("email").isNull()).join(
        united.where(F.col("_email").isNull()), F.col("name").eqNullSafe(F.col("_name")) & F.col("type").eqNullSafe(F.col("_type")))
    return known.unionByName(unknown).select("id_customer", "id_united", "email")


def united_customers(dimension: DataFrame, fact: DataFrame, mapped: DataFrame) -> DataFrame:
    """One row per customer: the description under its smallest key, the number of entries, and its sales lines and revenue."""
    lines = fact.groupBy(F.col("id_customer").alias("_key")).agg(F.count(F.lit(1)).alias("_lines"), sum_or_zero("total").alias("_revenue"))
    totals = mapped.join(lines, F.col("id_customer") == F.col("_key"), "left").groupBy("id_united").agg(
        F.min("email").alias("customer_email"), F.count(F.lit(1)).cast("long").alias("merged_rows"),
        sum_or_zero("_lines").cast("long").alias("lines"), sum_or_zero("_revenue").cast("double").alias("revenue"))
    described = dimension.select("id_customer", "customer_name", "customer_type")
    return totals.join(described, F.col("id_united") == F.col("id_customer")).select(
        "id_customer", "customer_name", "customer_email", "customer_type", "merged_rows", "lines", "revenue")


def unite_customers(spark: SparkSession, star: dict[str, DataFrame], store_root: str) -> DataFrame:
    """Store the united customers and the map from every key of the dimension to its customer, in one commit."""
    mapped = materialize(customer_map(star["customers"]))
    united = materialize(united_customers(star["customers"], star["sales_fact"], mapped))
    store = TableStore(spark, store_root)
    store.publish({CUSTOMERS: united, CUSTOMER_MAP: mapped.select("id_customer", "id_united")}, [CUSTOMERS, CUSTOMER_MAP])
    return store.read(CUSTOMERS)


def sales_customer_master_query(spark: SparkSession, folder: str) -> DataFrame:
    return unite_customers(spark, sales.sales_star(sales.read_clean(spark, folder)), new_output_dir(spark, "united_customers"))
