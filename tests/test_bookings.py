import pytest
from pyspark.sql import functions as F

from tablewright.operators import ContractViolation
from tablewright.plans import bookings, bookings_sql
from tablewright.sources.store import TableStore
from tests.oracle import assert_same_rows

CASES = [
    (bookings.bookings_clean_query, bookings_sql.CLEAN_BOOKINGS_SQL),
    (bookings.booking_ships_query, bookings_sql.BOOKING_SHIPS_SQL),
    (bookings.booking_countries_query, bookings_sql.BOOKING_COUNTRIES_SQL),
    (bookings.booking_suites_query, bookings_sql.BOOKING_SUITES_SQL),
    (bookings.booking_packages_query, bookings_sql.BOOKING_PACKAGES_SQL),
    (bookings.booking_sources_query, bookings_sql.BOOKING_SOURCES_SQL),
    (bookings.bookings_fact_query, bookings_sql.BOOKINGS_FACT_SQL),
    (bookings.income_by_ship_month_query, bookings_sql.INCOME_BY_SHIP_MONTH_SQL),
    (bookings.country_booking_share_query, bookings_sql.COUNTRY_BOOKING_SHARE_SQL),
    (bookings.satisfaction_by_suite_query, bookings_sql.SATISFACTION_BY_SUITE_SQL),
    (bookings.top_countries_by_income_query, bookings_sql.TOP_COUNTRIES_BY_INCOME_SQL),
    (bookings.occupancy_range_by_route_query, bookings_sql.OCCUPANCY_RANGE_BY_ROUTE_SQL),
    (bookings.lead_time_quartiles_query, bookings_sql.LEAD_TIME_QUARTILES_SQL),
    (bookings.channel_package_crosstab_query, bookings_sql.CHANNEL_PACKAGE_CROSSTAB_SQL),
    (bookings.spend_satisfaction_correlation_query, bookings_sql.SPEND_SATISFACTION_CORRELATION_SQL),
    (bookings.ship_median_daily_spend_query, bookings_sql.SHIP_MEDIAN_DAILY_SPEND_SQL),
    (bookings.duplicate_income_impact_query, bookings_sql.DUPLICATE_INCOME_IMPACT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_folder, query, sql):
    assert_same_rows(query(spark, small_folder), sql, small_folder)


@pytest.mark.parametrize("query,sql", [CASES[0], CASES[6]], ids=["clean", "fact"])
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, query, sql):
    assert_same_rows(query(spark, odd_folder), sql, odd_folder)


def test_star_round_trip_restores_clean_rows(spark, small_folder):
    clean = bookings.read_clean(spark, small_folder)
    star = bookings.bookings_star(clean)
    fact = star["bookings_fact"]
    ships = star["ships"]
    back = fact.join(ships, "id_ship").select(
        "booking_id", F.col("ship_name").alias("ship"), F.col("company"), F.col("route_type").alias("route"))
    expected = clean.select("booking_id", "ship", "company", "route")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    assert fact.count() == clean.count()


def test_keys_do_not_depend_on_partitioning(spark, small_folder):
    clean = bookings.read_clean(spark, small_folder)
    dim = bookings.DIMENSIONS[1]
    a = bookings.build_dimension(clean.repartition(1), dim).collect()
    b = bookings.build_dimension(clean.repartition(13), dim).collect()
    assert sorted(a) == sorted(b)
    keys = sorted(r[dim.key] for r in a)
    assert keys == list(range(1, len(keys) + 1))


def test_contract_has_no_violations_on_clean_star(spark, small_folder):
    star = bookings.bookings_star(bookings.read_clean(spark, small_folder))
    rows = bookings.star_violations(star).collect()
    assert len(rows) == 6 * len(bookings.BOOKING_RULES)
    assert sum(r["violations"] for r in rows) == 0


def test_failed_load_keeps_previous_star(spark, small_folder, scratch):
    raw = spark.read.parquet(f"{small_folder}/cruise_bookings.parquet")
    first = {r["table_name"]: r["stored_rows"] for r in bookings.load_bookings_star(spark, raw, scratch).collect()}
    # one booking with an impossible satisfaction score, made up for the test
    bad = raw.withColumn("satisfaction", F.when(F.col("booking_id") == raw.first()["booking_id"], F.lit(7.5))
                         .otherwise(F.col("satisfaction")))
    with pytest.raises(ContractViolation, match="bookings_fact.range"):
        bookings.load_bookings_star(spark, bad, scratch)
    store = TableStore(spark, scratch)
    after = {t: store.read(t).count() for t in bookings.STAR_TABLES}
    assert after == first


def test_stopped_load_is_invisible_and_rerun_is_complete(spark, small_folder, scratch):
    raw = spark.read.parquet(f"{small_folder}/cruise_bookings.parquet")

    class Stop(Exception):
        pass

    def stop_after_two(name, seen=[]):
        seen.append(name)
        if len(seen) == 2:
            raise Stop()

    with pytest.raises(Stop):
        bookings.load_bookings_star(spark, raw, scratch, after_table=stop_after_two)
    store = TableStore(spark, scratch)
    assert store.current_run() is None
    out = {r["table_name"]: r["stored_rows"] for r in bookings.load_bookings_star(spark, raw, scratch).collect()}
    assert set(out) == set(bookings.STAR_TABLES)
    assert out["bookings_fact"] == bookings.read_clean(spark, small_folder).count()


def test_month_layout_prunes_folders(spark, small_folder, scratch, capsys):
    fact = bookings.bookings_star(bookings.read_clean(spark, small_folder))["bookings_fact"]
    laid = bookings.fact_layout(spark, fact, scratch)
    assert laid.count() == fact.count()
    month = laid.select("travel_month").first()["travel_month"]
    one = laid.where(F.col("travel_month") == F.lit(month))
    capsys.readouterr()
    one.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(travel_month" in plan
    assert one.count() == fact.where(F.trunc("travel_date", "month") == F.lit(month)).count()


def test_copies_can_be_dropped_once_texts_are_keys(spark):
    # made-up bookings: copies, also with nulls, a repeated number, and rows that differ in one text or in a further column only
    first = (1, "2024-03-01", "2024-01-01", "Aida", "Line", "North", 900, 400, "Spain", "Inside", "Basic", "Web", 60, 7, 1, 2, 80.5, 900.0, 20.0, 4.5)
    other_ship, no_texts = (*first[:3], "aida", *first[4:]), (2, *first[1:3], None, None, *first[5:8], None, *first[9:19], None)
    rows = [(*first, "a"), (*first, "a"), (*first, "b"), (*other_ship, "a"), (*no_texts, "a"), (*no_texts, "a"), (*[None] * 20, None), (*[None] * 20, None)]
    raw = spark.createDataFrame(rows, bookings.BOOKING_SCHEMA.simpleString()[7:-1].replace(",", ", ").replace(":", " ") + ", note string").repartition(3)
    expected = bookings.bookings_star(bookings.clean_bookings(raw))
    star = bookings.bookings_star(bookings.clean_bookings(raw, keep_copies=True), drop_copies=True)
    for name, table in expected.items():
        assert star[name].columns == table.columns
        assert sorted(map(repr, star[name].collect())) == sorted(map(repr, table.collect()))
    assert star["bookings_fact"].count() == 5
