"""Store receipts job: clean hand-typed receipt lines and build a sales star with first-seen keys.

Receipt lines arrive in file order (``line_no``). Cleaning, in this order: drop lines equal to
an earlier line in everything but ``line_no`` (the first is kept); tidy the branch name
(strip, then capitalize every word) and the payment method (capitalized, not stripped);
compute the line total ``quantity * unit_price * (1 - discount_rate)``; read the hand-typed
sale date (``yyyy-MM-dd``, else month first ``M/d/yyyy``, else day first ``d/M/yyyy``).

Dimension keys follow the order in which each customer, branch or product first appears in
the file, so the key of a member never depends on names that come later.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import capitalize_text, parse_date_first_match, strip_text, title_text
from tablewright.functions.dates import with_dates
from tablewright.operators import ForeignKey, TableContract, attach_key, dense_keys, drop_exact_copies, number_bounded, sum_or_zero, top_k
from tablewright.operators.contracts import table_violations
from tablewright.operators.lookup import fits_broadcast
from tablewright.session import in_parallel, materialize, new_output_dir
from tablewright.sources.files import export_tables, read_csv_typed
from tablewright.sources.store import TableStore
from tablewright.sources.tables import STORE_RECEIPTS, read_table

SALE_DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy"]
RECEIPT_COLUMNS = [
    "sale_id", "sale_date", "customer_name", "customer_email", "customer_type", "branch", "branch_city",
    "seller", "product", "category", "unit_price", "quantity", "discount_rate", "payment_method", "line_no",
]
RECEIPT_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c in ("unit_price", "discount_rate")
                  else T.LongType() if c in ("quantity", "line_no") else T.StringType(), True)
    for c in RECEIPT_COLUMNS
])
CLEAN_COLUMNS = RECEIPT_COLUMNS[:-1] + ["total", "line_no"]
FACT_COLUMNS = [
    "sale_id", "sale_date", "id_customer", "id_branch", "seller", "id_product", "unit_price", "quantity",
    "discount_rate", "payment_method", "total",
]


@dataclass(frozen=True)
class Dimension:
    table: str
    key: str
    attributes: tuple[str, ...]


DIMENSIONS = [
    Dimension("customers", "id_customer", ("customer_name", "customer_email", "customer_type")),
    Dimension("branches", "id_branch", ("branch", "branch_city")),
    Dimension("products", "id_product", ("product", "category")),
]
STAR_TABLES = [d.table for d in DIMENSIONS] + ["sales_fact"]


def line_total(quantity: str = "quantity", price: str = "unit_price", discount: str = "discount_rate"):
    return F.col(quantity) * F.col(price) * (F.lit(1.0) - F.col(discount))


def tidy_lines(lines: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Per-line cleaning after de-duplication: branch and payment text, line total, sale date.

    Columns named in ``also`` are passed on as they are.
    """
    dated = with_dates(lines, {"sale_date": parse_date_first_match("sale_date", SALE_DATE_FORMATS, what="sale_date")})
    return dated.withColumns({
        "branch": title_text(strip_text("branch")),
        "payment_method": capitalize_text("payment_method"),
        "total": line_total(),
    }).select(*CLEAN_COLUMNS, *also)


def clean_sales(receipts: DataFrame) -> DataFrame:
    """Drop repeated lines (keeping the first), then tidy each kept line."""
    return tidy_lines(drop_exact_copies(receipts, order_col="line_no"))


def read_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sales(read_table(spark, folder, STORE_RECEIPTS))


def sales_clean_query(spark: SparkSession, folder: str) -> DataFrame:
    return read_clean(spark, folder)


def first_seen_dimension(clean: DataFrame, dim: Dimension, start: int = 0) -> DataFrame:
    """Distinct attribute tuples keyed ``start + 1 ..`` in order of their first line.

    The first line of each tuple is found with a grouped minimum (pre-aggregated map-side, so
    a walk-in customer on a tenth of all lines costs no more than any other); the tuples are
    then numbered with a distributed sort.
    """
    first = clean.groupBy(*dim.attributes).agg(F.min("line_no").alias("_first_line"))
    keyed = dense_keys(first, [F.col("_first_line").asc()], dim.key)
    if start:
        keyed = keyed.withColumn(dim.key, F.col(dim.key) + F.lit(start))
    # dense_keys reads from a checkpoint, so the dimension is already stored once
    return keyed.select(dim.key, *dim.attributes)


def sales_fact(clean: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    small = dict(zip([d.table for d in DIMENSIONS], in_parallel(fits_broadcast, [dims[d.table] for d in DIMENSIONS])))
    fact = clean
    for dim in DIMENSIONS:
        fact = attach_key(fact, dims[dim.table], dim.key, [(a, a) for a in dim.attributes], broadcast=small[dim.table])
    return fact.select(*FACT_COLUMNS)


def sales_star(clean: DataFrame) -> dict[str, DataFrame]:
    clean = materialize(clean)
    dims = dict(zip([d.table for d in DIMENSIONS], in_parallel(lambda d: first_seen_dimension(clean, d), DIMENSIONS)))
    return {**dims, "sales_fact": sales_fact(clean, dims)}


def _dimension_query(table: str):
    dim = next(d for d in DIMENSIONS if d.table == table)

    def query(spark: SparkSession, folder: str) -> DataFrame:
        # a copy comes after the line it repeats, so it changes no member's first line
        return first_seen_dimension(tidy_lines(read_table(spark, folder, STORE_RECEIPTS)), dim)

    query.__name__ = f"{table}_dimension_query"
    query.__doc__ = f"The {table} dimension of the sales star (first-seen keys)."
    return query


sales_customers_dim_query = _dimension_query("customers")
sales_branches_dim_query = _dimension_query("branches")
sales_products_dim_query = _dimension_query("products")


def sales_fact_query(spark: SparkSession, folder: str) -> DataFrame:
    return sales_star(read_clean(spark, folder))["sales_fact"]


def build_sales_star(spark: SparkSession, receipts: DataFrame, store_root: str, keep_versions: int | None = None) -> DataFrame:
    """Whole job: clean, build the star, publish the four tables together; rows per stored table.

    Each run becomes the store's next version. With ``keep_versions``, only so many of the newest ones stay.
    """
    star = sales_star(clean_sales(receipts))
    store = TableStore(spark, store_root)
    counts = store.publish(star, STAR_TABLES)
    if keep_versions:
        store.keep_newest(keep_versions)
    return spark.createDataFrame([(n, *counts[n]) for n in STAR_TABLES],
                                 "table_name string, source_rows bigint, stored_rows bigint")


def sales_star_build_query(spark: SparkSession, folder: str) -> DataFrame:
    return build_sales_star(spark, read_table(spark, folder, STORE_RECEIPTS), new_output_dir(spark, "sales_star"))


def star_contracts() -> dict[str, tuple[TableContract, list[str]]]:
    """The contract of each table of the sales star, and the rules that apply to it."""
    every = ["columns", "primary_key", "not_null"]
    contracts = {
        d.table: (TableContract(
            name=d.table, columns=[d.key, *d.attributes], key=d.key, optional=["customer_email", "category"],
            unique_name=None if d.table == "customers" else d.attributes[0]), every + ["unique_name"] * (d.table != "customers"))
        for d in DIMENSIONS}
    fact = TableContract(
        name="sales_fact", columns=FACT_COLUMNS, key="sale_id", foreign_keys=[ForeignKey(d.key, d.table, d.key) for d in DIMENSIONS],
        row_rules={"lower_bound": [F.col("quantity") <= 0, *[F.col(c) < 0 for c in ("unit_price", "discount_rate", "total")]]})
    return contracts | {"sales_fact": (fact, every + ["foreign_key", "lower_bound"])}


def star_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Violating rows per table and rule that applies to it, zeros included."""
    counts = [table_violations(contract, star[name], star, rules) for name, (contract, rules) in star_contracts().items()]
    return reduce(DataFrame.unionByName, counts)


def sales_star_load_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    return star_violations(sales_star(read_clean(spark, folder)))


# Folder names of the exported star.
EXPORT_NAMES = {"customers": "customers_dim", "branches": "branches_dim", "products": "products_dim",
                "sales_fact": "sales_fact"}


def sales_csv_export_query(spark: SparkSession, folder: str) -> DataFrame:
    star = {EXPORT_NAMES[n]: df for n, df in sales_star(read_clean(spark, folder)).items()}
    return export_tables(spark, star, new_output_dir(spark, "sales_csv"))


def top_branches_by_revenue(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` branches (cleaned name and city) with the most revenue after discounts."""
    per = clean.groupBy("branch", "branch_city").agg(
        sum_or_zero("total").cast("double").alias("revenue"))
    return top_k(per, [F.desc("revenue"), F.asc_nulls_last("branch"), F.asc_nulls_last("branch_city")], k)


def top_branches_by_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_branches_by_revenue(read_clean(spark, folder))


def sale_date_formats(receipts: DataFrame) -> DataFrame:
    """Lines per way of writing the sale date: iso, month_first, day_first, ambiguous or unreadable.

    A slash date is ambiguous when both its first two numbers are 12 or less; cleaning reads it
    month first, which may be wrong for a day-first writer.
    """
    text = F.col("sale_date")
    a, b = (F.regexp_extract(text, r"^(\d{1,2})/(\d{1,2})/\d{4}$", i).try_cast("int") for i in (1, 2))
    month_first, day_first = F.try_to_date(text, "M/d/yyyy").isNotNull(), F.try_to_date(text, "d/M/yyyy").isNotNull()
    written = (
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), "iso")
        .when((a <= 12) & (b <= 12) & month_first, "ambiguous")
        .when((a <= 12) & month_first, "month_first")
        .when((b <= 12) & day_first, "day_first")
        .otherwise("unreadable")
    )
    return receipts.groupBy(written.alias("date_format")).agg(F.count(F.lit(1)).cast("long").alias("lines"))


def sale_date_formats_query(spark: SparkSession, folder: str) -> DataFrame:
    return sale_date_formats(read_table(spark, folder, STORE_RECEIPTS))


def branch_name_variants(receipts: DataFrame) -> DataFrame:
    """Raw branch texts, their cleaned name, lines per text and the number of texts per cleaned name."""
    per = receipts.groupBy(F.col("branch").alias("raw_branch")).agg(F.count(F.lit(1)).cast("long").alias("lines"))
    per = per.withColumn("clean_branch", title_text(strip_text("raw_branch")))
    variants = per.groupBy(F.col("clean_branch").alias("_clean")).agg(
        F.count(F.lit(1)).cast("long").alias("variants"))
    joined = per.join(variants, F.col("clean_branch").eqNullSafe(F.col("_clean")), "left")
    return joined.select("raw_branch", "clean_branch", "lines", "variants")


def branch_name_variants_query(spark: SparkSession, folder: str) -> DataFrame:
    return branch_name_variants(read_table(spark, folder, STORE_RECEIPTS))


def first_lines(receipts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lines with the smallest ``line_no``, unchanged, with their position."""
    return top_k(receipts, [F.asc("line_no")], k)


def receipts_first_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return first_lines(read_table(spark, folder, STORE_RECEIPTS))


def approx_distinct_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog estimates of distinct customers and e-mail addresses."""
    customer = F.struct("customer_name", "customer_email", "customer_type")
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.approx_count_distinct(customer, rsd).cast("long").alias("customers"),
        F.approx_count_distinct("customer_email", rsd).cast("long").alias("emails"),
    )


def approx_distinct_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers(read_clean(spark, folder))


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of products on one ticket, and how much more often they meet there than by chance.

    Of lines with the same ``sale_id`` the last one counts. A ticket is all lines whose
    ``sale_id`` is equal up to its last dash. Tickets with the same set of products are counted
    before pairs are formed, so a common basket is paired once.
    """
    lines = clean.groupBy("sale_id").agg(F.max_by(F.struct("product"), "line_no").alias("line"))
    ticket = F.regexp_replace("sale_id", r"(?s)-[^-]*\z", "").alias("ticket")
    tickets = lines.select(ticket, "line.product").groupBy("ticket").agg(F.sort_array(F.collect_set("product")).alias("basket"))
    baskets = materialize(tickets.groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    total = baskets.agg(F.sum("n")).first()[0] or 0
    single = baskets.select(F.explode("basket").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    later = lambda a, i: F.transform(F.slice("basket", i + 2, F.size("basket")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))
    pairs = baskets.select(F.explode(F.flatten(F.transform("basket", later))).alias("p"), "n").groupBy("p.product_a", "p.product_b").agg(
        F.sum("n").alias("tickets"))
    out = pairs.join(single.toDF("product_a", "tickets_a"), "product_a").join(single.toDF("product_b", "tickets_b"), "product_b")
    lift = F.col("tickets") * F.lit(float(total)) / (F.col("tickets_a").cast("double") * F.col("tickets_b"))
    return out.select("product_a", "product_b", "tickets", "tickets_a", "tickets_b", lift.alias("lift"))


def products_bought_together_query(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(read_clean(spark, folder))


def read_receipts_csv(spark: SparkSession, paths) -> DataFrame:
    """Receipt lines from CSV files: declared types (dates stay text), tokens as null, bad numbers fail."""
    return read_csv_typed(spark, paths, RECEIPT_SCHEMA)
