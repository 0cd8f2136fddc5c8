"""Loading the sound bookings of a faulty file, with the others set aside."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators import ContractViolation
from tablewright.plans import bookings
from tablewright.sources.store import TableStore

# one made-up booking; the cases change single values of it
BOOKING = dict(
    travel_date="2024-05-20", booking_date="2024-01-05", ship="Aurora", company="North Line", route="Ocean", ship_cabins=900, ship_crew=400,
    country="Norway", suite="Balcony", package="Cruise Only", channel="Web", lead_days=136, nights=7, cabins=1, passengers=2, occupancy=81.5,
    income=1500.0, daily_spend=80.25, satisfaction=4.5)
CASES = [
    ({}, ""),
    ({"satisfaction": None}, ""),
    ({"satisfaction": 5.04}, ""),
    ({"satisfaction": 5.06}, "range"),
    ({"travel_date": "soon"}, "bad_date"),
    ({"booking_date": "2023-02-29"}, "bad_date"),
    ({"travel_date": None}, "missing_value"),
    ({"country": None, "nights": 0}, "lower_bound,missing_value"),
    ({"income": -0.01}, "lower_bound"),
    ({"income": 1e10}, "type_fit"),
    ({"suite": "x" * 51}, "type_fit"),
    ({"ship_crew": 2**31}, "type_fit"),
    ({"occupancy": 999.995, "satisfaction": -3.0, "booking_date": "5/1/2024"}, "bad_date,range,type_fit"),
]
SCHEMA = ", ".join(f"{c} {'bigint' if isinstance(BOOKING.get(c, 0), int) else 'double' if isinstance(BOOKING[c], float) else 'string'}"
                   for c in bookings.BOOKING_COLUMNS)


def table(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in bookings.BOOKING_COLUMNS) for r in rows], SCHEMA)


def faulty_bookings():
    rows = [BOOKING | changes | {"booking_id": i} for i, (changes, _) in enumerate(CASES)]
    expected = {(i, reasons) for i, (_, reasons) in enumerate(CASES) if reasons}
    rows += [rows[0], rows[4]]  # copies count once
    rows += [BOOKING | {"booking_id": 50}, BOOKING | {"booking_id": 50, "nights": 8}, BOOKING | {"booking_id": 50, "nights": -8}]
    rows += [BOOKING | {"booking_id": None}, BOOKING | {"booking_id": None, "nights": 9}]
    return rows, expected | {(50, "repeated_id"), (50, "lower_bound,repeated_id"), (None, "missing_value")}


def test_faulty_rows_are_set_aside_with_their_reasons(spark, scratch):
    rows, expected = faulty_bookings()
    report = {r["table_name"]: r["stored_rows"] for r in bookings.load_bookings_with_quarantine(spark, table(spark, rows), scratch).collect()}
    store = TableStore(spark, scratch)
    aside = store.read(bookings.SET_ASIDE)
    assert {(r["booking_id"], r["reasons"]) for r in aside.collect()} == expected
    assert aside.columns == [*bookings.BOOKING_COLUMNS, "reasons"] and aside.schema["travel_date"].dataType.typeName() == "string"
    assert {r["booking_id"] for r in store.read("bookings_fact").collect()} == {0, 1, 2}
    assert report["bookings_fact"] + report[bookings.SET_ASIDE] == table(spark, rows).distinct().count()
    # a second load replaces everything
    bookings.load_bookings_with_quarantine(spark, table(spark, [BOOKING | {"booking_id": 7}]), scratch)
    assert store.read(bookings.SET_ASIDE).count() == 0 and store.read("bookings_fact").count() == 1


def test_faults_of_a_dimension_still_fail_the_load(spark, scratch):
    good = [BOOKING | {"booking_id": i} for i in range(3)]
    bookings.load_bookings_with_quarantine(spark, table(spark, good), scratch)
    with pytest.raises(ContractViolation, match="ships.unique_name"):
        bookings.load_bookings_with_quarantine(spark, table(spark, good + [BOOKING | {"booking_id": 4, "ship_crew": 9}]), scratch)
    assert TableStore(spark, scratch).read("bookings_fact").count() == 3


def test_rows_without_faults_are_all_loaded(spark, small_folder, scratch):
    raw = spark.read.parquet(f"{small_folder}/cruise_bookings.parquet").where(F.col("booking_id") % 50 == 0)
    bookings.load_bookings_with_quarantine(spark, raw, scratch)
    store = TableStore(spark, scratch)
    assert store.read(bookings.SET_ASIDE).count() == 0 and store.read("bookings_fact").count() == raw.distinct().count()
