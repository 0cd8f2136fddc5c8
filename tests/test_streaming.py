"""Streams and incremental loads: final results equal the batch answers, restarts neither lose nor repeat rows."""

import os

import pytest
from pyspark.sql import functions as F

from tablewright.plans import bookings, sales
from tablewright.sources.tables import table_path
from tablewright.streaming import bookings as bookings_stream
from tablewright.streaming import bookings_sql as bookings_stream_sql
from tablewright.streaming import receipts as receipts_stream
from tablewright.streaming import receipts_sql as receipts_stream_sql
from tests.oracle import assert_same_rows

CASES = [
    (bookings_stream.bookings_stream_clean_query, bookings_stream_sql.STREAM_CLEAN_BOOKINGS_SQL),
    (bookings_stream.bookings_stream_income_by_ship_query, bookings_stream_sql.INCOME_BY_SHIP_SQL),
    (bookings_stream.bookings_stream_monthly_income_query, bookings_stream_sql.MONTHLY_INCOME_SQL),
    (receipts_stream.receipts_stream_star_query, receipts_stream_sql.STREAM_SALES_FACT_SQL),
    (receipts_stream.receipts_stream_revenue_by_branch_query, receipts_stream_sql.REVENUE_BY_BRANCH_SQL),
    (receipts_stream.receipts_latest_lines_query, receipts_stream_sql.LATEST_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_reference_sql(spark, small_folder, query, sql):
    assert_same_rows(query(spark, small_folder), sql, small_folder)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_reference_sql_on_odd_rows(spark, odd_folder, query, sql):
    assert_same_rows(query(spark, odd_folder), sql, odd_folder)


def _split_in_order(spark, folder, table, order_col, parts, dest):
    """Write ``table`` as ``parts`` files in consecutive ranges of ``order_col`` (file k holds range k)."""
    df = spark.read.parquet(table_path(folder, table))
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    width = (hi - lo) // parts + 1
    tagged = df.withColumn("_part", F.floor((F.col(order_col) - lo) / width))
    paths = []
    for k in range(parts):
        path = os.path.join(dest, f"part{k}")
        tagged.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, k, src_dir):
    """Make the first ``k`` part files visible in ``src_dir`` (links to the written files)."""
    os.makedirs(src_dir, exist_ok=True)
    for i, p in enumerate(paths[:k]):
        for name in os.listdir(p):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(src_dir, f"{i}-{name}")):
                os.link(os.path.join(p, name), os.path.join(src_dir, f"{i}-{name}"))


def test_booking_stream_over_several_files_with_a_restart(spark, small_folder, scratch):
    parts = _split_in_order(spark, small_folder, "cruise_bookings", "booking_id", 3, os.path.join(scratch, "parts"))
    src = os.path.join(scratch, "src")
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    schema = spark.read.parquet(table_path(small_folder, "cruise_bookings")).schema
    for k in (2, 3):
        _stage(parts, k, src)
        raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        got = bookings_stream.run_clean(spark, raw, out, cp)
    expected = bookings.read_clean(spark, small_folder)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_receipt_star_stream_keeps_keys_over_batches_and_restart(spark, small_folder, scratch):
    parts = _split_in_order(spark, small_folder, "store_receipts", "line_no", 3, os.path.join(scratch, "parts"))
    src = os.path.join(scratch, "src")
    root, cp = os.path.join(scratch, "star"), os.path.join(scratch, "cp")
    schema = spark.read.parquet(table_path(small_folder, "store_receipts")).schema
    keys_after_first = None
    for k in (1, 3):
        _stage(parts, k, src)
        raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        star = receipts_stream.run_star(spark, raw, root, cp)
        if keys_after_first is None:
            keys_after_first = {tuple(r) for r in star.read("customers").collect()}
    assert keys_after_first <= {tuple(r) for r in star.read("customers").collect()}
    batch = sales.sales_star(sales.read_clean(spark, small_folder))
    for table in ["customers", "branches", "products", "sales_fact"]:
        got, exp = star.read(table), batch[table].select(*star.read(table).columns)
        assert got.count() == exp.count(), table
        assert got.exceptAll(exp).count() == 0, table


def test_receipt_star_stream_keeps_lines_of_files_out_of_order(spark, small_folder, scratch):
    parts = _split_in_order(spark, small_folder, "store_receipts", "line_no", 3, os.path.join(scratch, "parts"))
    schema = spark.read.parquet(table_path(small_folder, "store_receipts")).schema
    src = os.path.join(scratch, "src")
    for k, part in enumerate([parts[2], parts[0], parts[2], parts[1]]):  # the last third first, and once more
        _stage([part], 1, os.path.join(src, f"batch-{k}"))
        raw = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        star = receipts_stream.run_star(spark, raw, os.path.join(scratch, "star"), os.path.join(scratch, "cp"))
    assert star.read("sales_fact").count() == sales.read_clean(spark, small_folder).count()


def test_latest_lines_ignore_a_replayed_batch(spark, small_folder, scratch):
    clean = sales.read_clean(spark, small_folder)
    root = os.path.join(scratch, "latest")
    tagged = receipts_stream.line_batches(clean, 3)
    latest = receipts_stream.LatestLines(spark, root, clean.schema)
    applied = [latest.merge(tagged.where(F.col("_batch") == batch_id).drop("_batch"), batch_id) for batch_id in [0, 1, 1, 2, 0]]
    assert applied == [True, True, False, True, False]
    assert_same_rows(latest.read(), receipts_stream_sql.LATEST_LINES_SQL, small_folder)


def test_latest_lines_rewrite_only_the_ranges_of_a_batch(spark, small_folder, scratch):
    clean = sales.read_clean(spark, small_folder).limit(50).drop("sale_id")
    # made-up ids, one of them null and two with characters that paths treat specially
    ids = spark.createDataFrame([(i, s) for i, s in enumerate(["A1-1", "A1-2", "A2-1", "B/=-1", "%41-1", "", None])], "line_no bigint, sale_id string")
    lines = clean.limit(1).drop("line_no").crossJoin(ids)
    latest = receipts_stream.LatestLines(spark, scratch, lines.schema, prefix=2)
    assert latest.read().count() == 0
    latest.merge(lines, 0)
    before = latest._ranges()
    assert set(before) == {"A1", "A2", "B/", "%4", "", None} and latest.read().count() == 7
    latest.merge(lines.where("sale_id = 'A1-2'").withColumns({"line_no": F.lit(9).cast("long"), "quantity": F.lit(77).cast("long")}), 1)
    latest.merge(lines.where("sale_id = 'A2-1'").withColumns({"line_no": F.lit(-1).cast("long"), "quantity": F.lit(88).cast("long")}), 2)
    latest.merge(lines.limit(0), 3)
    assert {k for k, folder in latest._ranges().items() if folder != before[k]} == {"A1", "A2"}
    rows = {r["sale_id"]: r["quantity"] for r in latest.read().collect()}
    assert len(rows) == 7 and rows["A1-2"] == 77 and rows["A1-1"] == rows["A2-1"] != 88
