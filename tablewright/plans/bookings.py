"""Cruise bookings job: profile, clean, build a star schema, validate, load, and report on bookings.

The bookings file is flat: every row repeats its ship's description and carries the guest
country, suite, package and sales channel as text. Cleaning parses the two dates and then
drops exact copies. The star has five dimensions with dense keys in name order and a fact
with one row per clean booking.

Reports that the star answers by joining the fact to one dimension and grouping on a
dimension attribute are computed from the clean table grouped on the same attribute: the fact
has exactly one row per clean row and a key stands for exactly one attribute tuple, so the
answer is the same while the star never has to be built (and the join disappears).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import parse_date
from tablewright.functions.dates import with_dates
from tablewright.operators import (
    ForeignKey,
    TableContract,
    attach_key,
    crosstab_counts,
    dense_keys,
    drop_exact_copies,
    exact_quantiles,
    model_violations,
    number_bounded,
    quantile_label,
    quantile_values,
    sum_or_zero,
    top_k,
)
from tablewright.operators.compare import row_differences
from tablewright.operators.contracts import any_of, beyond_digits, broken_rules, outside_int32, too_long
from tablewright.operators.lookup import broadcast_if_small, fits_broadcast
from tablewright.operators.profile import profile_report
from tablewright.plans.hr import bucket_summary, conform, correlation_report, load_model, write_report
from tablewright.session import in_parallel, materialize, new_output_dir
from tablewright.sources.files import export_tables, read_by_month, read_csv_typed, rows_per_file, write_by_month
from tablewright.sources.store import ReconciliationError, TableStore
from tablewright.sources.tables import CRUISE_BOOKINGS, read_table

DATE_FORMAT = "yyyy-MM-dd"
BOOKING_COLUMNS = [
    "booking_id", "travel_date", "booking_date", "ship", "company", "route", "ship_cabins", "ship_crew",
    "country", "suite", "package", "channel", "lead_days", "nights", "cabins", "passengers", "occupancy",
    "income", "daily_spend", "satisfaction",
]
MEASURES = ["lead_days", "nights", "cabins", "passengers", "occupancy", "income", "daily_spend", "satisfaction"]
FACT_COLUMNS = [
    "booking_id", "travel_date", "booking_date", "id_ship", "id_country", "id_suite", "id_package",
    "id_booking_source", *MEASURES,
]
FREQUENCY_COLUMNS = ["ship", "country", "suite", "package", "channel"]
QUARTILES = ["Q1", "Q2", "Q3", "Q4"]


@dataclass(frozen=True)
class Dimension:
    """A dimension of the star: its table name, key, and (source column, stored name) pairs."""

    table: str
    key: str
    attributes: tuple[tuple[str, str], ...]


DIMENSIONS = [
    Dimension("ships", "id_ship", (("ship", "ship_name"), ("company", "company"), ("route", "route_type"),
                                   ("ship_cabins", "total_cabins"), ("ship_crew", "total_crew"))),
    Dimension("countries", "id_country", (("country", "guest_country"),)),
    Dimension("suites", "id_suite", (("suite", "suite_type"),)),
    Dimension("packages", "id_package", (("package", "package"),)),
    Dimension("booking_sources", "id_booking_source", (("channel", "booking_source"),)),
]
STAR_TABLES = [d.table for d in DIMENSIONS] + ["bookings_fact"]


# ---------------------------------------------------------------------------------------------
# Cleaning and the star
# ---------------------------------------------------------------------------------------------

def clean_bookings(raw: DataFrame, date_format: str = DATE_FORMAT, keep_copies: bool = False) -> DataFrame:
    """Parse both dates, then drop exact copies, unless they are left for ``bookings_star`` to drop."""
    parsed = parse_dates(raw, date_format)
    return parsed if keep_copies else drop_exact_copies(parsed).select(*BOOKING_COLUMNS)


def parse_dates(raw: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Both dates parsed with one pattern; a value that does not fit fails."""
    return with_dates(raw, {
        "travel_date": parse_date("travel_date", date_format, what="travel_date"),
        "booking_date": parse_date("booking_date", date_format, what="booking_date"),
    })


def read_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_bookings(read_table(spark, folder, CRUISE_BOOKINGS))


def bookings_clean_query(spark: SparkSession, folder: str) -> DataFrame:
    return read_clean(spark, folder)


def build_dimension(clean: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct attribute tuples (null a value of its own) keyed 1..N in ascending code-point order, nulls last."""
    sources = [s for s, _ in dim.attributes]
    tuples = clean.select(*sources).distinct()
    keyed = dense_keys(tuples, [F.col(s).asc_nulls_last() for s in sources], dim.key)
    # dense_keys reads from a checkpoint, so the dimension is already stored once
    return keyed.select(dim.key, *[F.col(s).alias(n) for s, n in dim.attributes])


def build_fact(clean: DataFrame, dims: dict[str, DataFrame], drop_copies: bool = False) -> DataFrame:
    """One row per clean booking with the five keys in place of the descriptive text.

    With ``drop_copies``, exact copies in ``clean`` are dropped once the keys are there: a key stands
    for exactly one attribute tuple, so the same rows are equal, and shorter ones are shuffled.
    """
    small = dict(zip([d.table for d in DIMENSIONS], in_parallel(fits_broadcast, [dims[d.table] for d in DIMENSIONS])))
    fact = clean
    for dim in DIMENSIONS:
        fact = attach_key(fact, dims[dim.table], dim.key, list(dim.attributes), broadcast=small[dim.table])
    if drop_copies:
        others = [c for c in clean.columns if c not in BOOKING_COLUMNS]
        fact = drop_exact_copies(fact.select(*FACT_COLUMNS, *others))
    return fact.select(*FACT_COLUMNS)


def bookings_star(clean: DataFrame, drop_copies: bool = False) -> dict[str, DataFrame]:
    """The six tables of the star, dimensions first; ``drop_copies`` if ``clean`` still has exact copies."""
    clean = materialize(clean)
    dims = dict(zip([d.table for d in DIMENSIONS], in_parallel(lambda d: build_dimension(clean, d), DIMENSIONS)))
    return {**dims, "bookings_fact": build_fact(clean, dims, drop_copies)}


def _dimension_query(table: str):
    dim = next(d for d in DIMENSIONS if d.table == table)

    def query(spark: SparkSession, folder: str) -> DataFrame:
        # copies of a booking add no member, so they need not be dropped first
        return build_dimension(parse_dates(read_table(spark, folder, CRUISE_BOOKINGS)), dim)

    query.__name__ = f"{table}_dimension_query"
    query.__doc__ = f"The {table} dimension of the bookings star."
    return query


booking_ships_query = _dimension_query("ships")
booking_countries_query = _dimension_query("countries")
booking_suites_query = _dimension_query("suites")
booking_packages_query = _dimension_query("packages")
booking_sources_query = _dimension_query("booking_sources")


def bookings_fact_query(spark: SparkSession, folder: str) -> DataFrame:
    return bookings_star(read_clean(spark, folder))["bookings_fact"]


# ---------------------------------------------------------------------------------------------
# Contract and load
# ---------------------------------------------------------------------------------------------

BOOKING_RULES = ["columns", "primary_key", "unique_name", "not_null", "foreign_key", "lower_bound", "range",
                 "type_fit"]
# Text limits of the stored dimension columns.
TEXT_LIMITS = {"ship_name": 150, "company": 150, "route_type": 100, "guest_country": 100, "package": 100,
               "suite_type": 50, "booking_source": 50}


# Limits of a booking's own measures; each predicate is true for a row that breaks its rule.
MEASURE_RULES = {
    "lower_bound": lambda: [F.col("lead_days") < 0, F.col("income") < 0, F.col("daily_spend") < 0,
                            F.col("nights") <= 0, F.col("cabins") <= 0, F.col("passengers") <= 0],
    "range": lambda: [~F.round("satisfaction", 1).between(0.0, 5.0)],
    "type_fit": lambda: [beyond_digits("occupancy", 3, 2), beyond_digits("income", 10, 2), beyond_digits("daily_spend", 8, 2),
                         beyond_digits("satisfaction", 2, 1), *map(outside_int32, ["lead_days", "nights", "cabins", "passengers"])],
}


def star_contracts() -> list[TableContract]:
    contracts = []
    for dim in DIMENSIONS:
        names = [n for _, n in dim.attributes]
        fits = [too_long(n, TEXT_LIMITS[n]) for n in names if n in TEXT_LIMITS]
        fits += [outside_int32(n) for n in names if n in ("total_cabins", "total_crew")] + [outside_int32(dim.key)]
        contracts.append(TableContract(name=dim.table, columns=[dim.key, *names], key=dim.key,
                                       unique_name=names[0], row_rules={"type_fit": fits}))
    contracts.append(TableContract(
        name="bookings_fact", columns=FACT_COLUMNS, key="booking_id", optional=["satisfaction"],
        foreign_keys=[ForeignKey(d.key, d.table, d.key) for d in DIMENSIONS],
        row_rules={name: rule() for name, rule in MEASURE_RULES.items()}
        | {"type_fit": MEASURE_RULES["type_fit"]() + [outside_int32(d.key) for d in DIMENSIONS]},
    ))
    return contracts


def star_violations(star: dict[str, DataFrame]) -> DataFrame:
    return model_violations(star_contracts(), star, BOOKING_RULES)


def bookings_contract_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    return star_violations(bookings_star(read_clean(spark, folder)))


# Stored types of the fact's amounts (rounded half away from zero on the cast).
STORED_TYPES = {"occupancy": "decimal(5,2)", "income": "decimal(12,2)", "daily_spend": "decimal(10,2)",
                "satisfaction": "decimal(3,1)", "travel_date": "date", "booking_date": "date"}


def load_bookings_star(spark: SparkSession, raw: DataFrame, store_root: str, after_table=None) -> DataFrame:
    """Whole job: clean, build the star, validate, publish dimensions before the fact, reconcile every table."""
    star = bookings_star(clean_bookings(raw, keep_copies=True), drop_copies=True)
    # the fact is checked, counted and written: build it once
    star["bookings_fact"] = materialize(star["bookings_fact"])
    return load_model(spark, star, star_violations(star), store_root, STORED_TYPES, after_table=after_table)


def bookings_star_load_query(spark: SparkSession, folder: str) -> DataFrame:
    return load_bookings_star(spark, read_table(spark, folder, CRUISE_BOOKINGS), new_output_dir(spark, "bookings_star"))


def audit_star(raw: DataFrame, store: TableStore) -> DataFrame:
    """Compare every stored table of the star with the one that ``raw`` gives, row by row.

    Equal row counts can hide changed, lost and doubled rows. A table without ``missing_rows`` and
    ``unexpected_rows`` holds exactly what it should.
    """
    star = bookings_star(clean_bookings(raw))
    compared = in_parallel(lambda t: row_differences(conform(star[t], STORED_TYPES), store.read(t)).first(), STAR_TABLES)
    return raw.sparkSession.createDataFrame(
        [(t, *row) for t, row in zip(STAR_TABLES, compared)],
        "table_name string, source_rows bigint, stored_rows bigint, missing_rows bigint, unexpected_rows bigint")


SET_ASIDE = "bookings_set_aside"


def booking_faults(raw: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """The distinct rows of ``raw`` with ``reasons``, the names of the rules that each one breaks.

    The rules are those of the star's contract as far as a single row shows them, and ``repeated_id``:
    another distinct row has the same booking number, and nothing tells which one is right. A row
    without a number has ``missing_value`` only.
    """
    rows = materialize(drop_exact_copies(raw.select(*BOOKING_COLUMNS)))
    repeated = rows.where(F.col("booking_id").isNotNull()).groupBy(F.col("booking_id").alias("_again")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(repeated.where(F.col("_n") > 1).select("_again"))
    stored_names = {source: name for d in DIMENSIONS for source, name in d.attributes}
    texts = [too_long(source, TEXT_LIMITS[name]) for source, name in stored_names.items() if name in TEXT_LIMITS]
    rules = {name: any_of(rule()) for name, rule in MEASURE_RULES.items()}
    rules["type_fit"] |= any_of([*texts, outside_int32("ship_cabins"), outside_int32("ship_crew")])
    rules["bad_date"] = any_of([F.col(c).isNotNull() & F.try_to_date(F.col(c), date_format).isNull() for c in ("travel_date", "booking_date")])
    rules["missing_value"] = any_of([F.col(c).isNull() for c in BOOKING_COLUMNS if c != "satisfaction"])
    rules["repeated_id"] = F.col("_again").isNotNull()
    joined = rows.join(broadcast_if_small(repeated), F.col("booking_id") == F.col("_again"), "left")
    return joined.select(*BOOKING_COLUMNS, broken_rules(rules).alias("reasons"))


def load_bookings_with_quarantine(spark: SparkSession, raw: DataFrame, store_root: str) -> DataFrame:
    """Load the star from the sound bookings and store the others beside it, as read, with their reasons.

    All tables appear in one commit, so loaded and set-aside rows always belong together; they add
    up to the distinct input rows. What single rows don't show, such as a ship with two
    descriptions, still fails the load. Returns ``(table_name, source_rows, stored_rows)``.
    """
    judged = materialize(booking_faults(raw))
    star = bookings_star(parse_dates(judged.where(F.size("reasons") == 0).drop("reasons")))
    star["bookings_fact"] = materialize(star["bookings_fact"])
    aside = judged.where(F.size("reasons") > 0).withColumn("reasons", F.array_join("reasons", ","))
    rows, loaded, kept = in_parallel(DataFrame.count, [judged, star["bookings_fact"], aside])
    if loaded + kept != rows:
        raise ReconciliationError(f"{loaded} loaded and {kept} set-aside rows are not the {rows} distinct input rows")
    return load_model(spark, star, star_violations(star), store_root, STORED_TYPES, beside={SET_ASIDE: aside})


def bookings_profile_report_query(spark: SparkSession, folder: str) -> DataFrame:
    report = profile_report(read_table(spark, folder, CRUISE_BOOKINGS), FREQUENCY_COLUMNS)
    return write_report(report, new_output_dir(spark, "bookings_profile"))


# Folder names of the exported star.
EXPORT_NAMES = {"ships": "ships_dim", "countries": "countries_dim", "suites": "suites_dim",
                "packages": "packages_dim", "booking_sources": "booking_sources_dim",
                "bookings_fact": "bookings_fact"}


def bookings_csv_export_query(spark: SparkSession, folder: str) -> DataFrame:
    star = bookings_star(read_clean(spark, folder))
    star = {EXPORT_NAMES[n]: df for n, df in star.items()}
    return export_tables(spark, star, new_output_dir(spark, "bookings_csv"))


def fact_layout(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Store the fact one folder per travel month, sorted by ship then date, and read it back."""
    write_by_month(fact, path, "travel_date", "travel_month", ["id_ship", "travel_date"])
    return read_by_month(spark, path, fact.schema, "travel_month")


def bookings_fact_layout_query(spark: SparkSession, folder: str) -> DataFrame:
    fact = bookings_star(read_clean(spark, folder))["bookings_fact"]
    return fact_layout(spark, fact, new_output_dir(spark, "bookings_fact_by_month"))


# ---------------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------------

def income_by_ship_month(clean: DataFrame) -> DataFrame:
    month = F.trunc(F.col("travel_date"), "month").cast("date")
    return clean.groupBy(F.col("ship").alias("ship_name"), month.alias("travel_month")).agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        sum_or_zero("passengers").cast("long").alias("passengers"),
        sum_or_zero("income").cast("double").alias("income"),
    )


def income_by_ship_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return income_by_ship_month(read_clean(spark, folder))


def country_booking_share(clean: DataFrame) -> DataFrame:
    per = clean.groupBy(F.col("country").alias("guest_country")).agg(F.count(F.lit(1)).cast("long").alias("bookings"))
    total = F.sum("bookings").over(Window.partitionBy())  # one row per country: a bounded result
    return per.select("guest_country", "bookings", (F.col("bookings") / total).cast("double").alias("share"))


def country_booking_share_query(spark: SparkSession, folder: str) -> DataFrame:
    return country_booking_share(read_clean(spark, folder))


def satisfaction_by_suite(clean: DataFrame) -> DataFrame:
    """Mean guest satisfaction per suite type, best first (unrated suites last)."""
    per = clean.groupBy(F.col("suite").alias("suite_type")).agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        F.count("satisfaction").cast("long").alias("rated"),
        F.avg("satisfaction").alias("mean_satisfaction"),
    )
    return number_bounded(per, [F.desc_nulls_last("mean_satisfaction"), F.asc_nulls_last("suite_type")])


def satisfaction_by_suite_query(spark: SparkSession, folder: str) -> DataFrame:
    return satisfaction_by_suite(read_clean(spark, folder))


def top_countries_by_income(clean: DataFrame, k: int = 10) -> DataFrame:
    per = clean.groupBy(F.col("country").alias("guest_country")).agg(
        sum_or_zero("income").cast("double").alias("income"))
    return top_k(per, [F.desc("income"), F.asc_nulls_last("guest_country")], k)


def top_countries_by_income_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_countries_by_income(read_clean(spark, folder))


def occupancy_range_by_route(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("route").isNotNull()).groupBy(F.col("route").alias("route_type")).agg(
        F.min("occupancy").cast("double").alias("min_occupancy"),
        F.max("occupancy").cast("double").alias("max_occupancy"),
        F.count("occupancy").cast("long").alias("counted"),
    )


def occupancy_range_by_route_query(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy_range_by_route(read_clean(spark, folder))


def lead_time_quartiles(clean: DataFrame) -> DataFrame:
    clean = materialize(clean.select("lead_days"))
    edges = quantile_values(clean, "lead_days", [0.0, 0.25, 0.5, 0.75, 1.0])
    labeled = clean.select("lead_days", quantile_label("lead_days", edges, QUARTILES).alias("quartile"))
    out = bucket_summary(labeled, "quartile", "lead_days", QUARTILES, "bookings", "min_lead_days", "max_lead_days")
    return out.withColumns({"min_lead_days": F.col("min_lead_days").cast("long"),
                            "max_lead_days": F.col("max_lead_days").cast("long")})


def lead_time_quartiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return lead_time_quartiles(read_clean(spark, folder))


def channel_package_crosstab(clean: DataFrame) -> DataFrame:
    return crosstab_counts(materialize(clean.select("channel", "package")), "channel", "package", "bookings")


def channel_package_crosstab_query(spark: SparkSession, folder: str) -> DataFrame:
    return channel_package_crosstab(read_clean(spark, folder))


def spend_satisfaction_correlation_query(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_report(read_clean(spark, folder), "daily_spend", "satisfaction")


def ship_median_daily_spend(clean: DataFrame) -> DataFrame:
    """Exact median daily guest spending per ship (null ship left out)."""
    ships = materialize(clean.where(F.col("ship").isNotNull()).select("ship", "daily_spend"))
    counts = ships.groupBy("ship").agg(F.count(F.lit(1)).cast("long").alias("bookings"))
    medians = exact_quantiles(ships, "daily_spend", [0.5], by=["ship"], names=["median_daily_spend"]).drop("n")
    return counts.join(medians, "ship", "left")


def ship_median_daily_spend_query(spark: SparkSession, folder: str) -> DataFrame:
    return ship_median_daily_spend(read_clean(spark, folder))


def duplicate_income_impact(raw: DataFrame) -> DataFrame:
    clean = clean_bookings(raw)
    before = raw.agg(F.count(F.lit(1)).cast("long").alias("rows_before"),
                     sum_or_zero("income").cast("double").alias("income_with_duplicates"))
    after = clean.agg(F.count(F.lit(1)).cast("long").alias("rows_after"),
                      sum_or_zero("income").cast("double").alias("income_without_duplicates"))
    joined = before.withColumn("_k", F.lit(1)).join(after.withColumn("_k", F.lit(1)), "_k")
    gap = F.col("income_with_duplicates") - F.col("income_without_duplicates")
    return joined.select(
        "rows_before", "rows_after", "income_with_duplicates", "income_without_duplicates", gap.alias("gap"),
        (F.try_divide(gap, F.col("income_with_duplicates")) * F.lit(100.0)).alias("gap_pct"),
    )


def duplicate_income_impact_query(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_income_impact(read_table(spark, folder, CRUISE_BOOKINGS))


def ship_nightly_occupancy(clean: DataFrame, ships: DataFrame) -> DataFrame:
    """Cabins and guests aboard each ship on each night on which a booking is aboard.

    A booking is aboard for ``nights`` nights from its travel date on; without a date or a
    positive number of nights it never is. Bookings of a ship with the same date and length are
    summed before they are spread over their nights, so the rows to spread grow with the calendar.
    """
    ship = next(d for d in DIMENSIONS if d.table == "ships")
    sources = [s for s, _ in ship.attributes]
    sums = ("bookings", "cabins_booked", "passengers")
    stays = clean.where("nights >= 1 AND travel_date IS NOT NULL").groupBy(*sources, "travel_date", "nights").agg(
        F.count(F.lit(1)).alias("bookings"), sum_or_zero("cabins").alias("cabins_booked"), sum_or_zero("passengers").alias("passengers"))
    last = F.date_add("travel_date", F.col("nights").cast("int") - 1)
    keyed = attach_key(stays, ships, ship.key, list(ship.attributes))
    nightly = keyed.withColumn("night", F.explode(F.sequence("travel_date", last))).groupBy(
        "id_ship", F.col("ship").alias("ship_name"), "night", F.col("ship_cabins").alias("total_cabins")).agg(
        *[F.sum(c).cast("long").alias(c) for c in sums])
    return nightly.select(
        "id_ship", "ship_name", "night", *sums, "total_cabins", (F.col("total_cabins") - F.col("cabins_booked")).alias("free_cabins"),
        (F.try_divide("cabins_booked", "total_cabins") * 100).alias("occupancy_pct"))


def ship_nightly_occupancy_query(spark: SparkSession, folder: str) -> DataFrame:
    return ship_nightly_occupancy(read_clean(spark, folder), booking_ships_query(spark, folder))


def approx_booking_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of each measure from bounded-memory sketches (rank error n / accuracy)."""
    probs = [0.5, 0.9, 0.99]
    agg = clean.agg(*[
        F.struct(F.lit(m).alias("column_name"), F.count(m).cast("long").alias("n"),
                 F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias("p")).alias(f"_{i}")
        for i, m in enumerate(MEASURES)
    ])
    rows = agg.select(F.explode(F.array(*[F.col(f"_{i}") for i in range(len(MEASURES))])).alias("_r")).select("_r.*")
    return rows.select("column_name", "n", *[F.col("p")[i].cast("double").alias(f"p{int(round(p * 100))}")
                                              for i, p in enumerate(probs)])


def approx_booking_percentiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_booking_percentiles(read_clean(spark, folder))


def approx_ship_median_spend(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return clean.where(F.col("ship").isNotNull()).groupBy("ship").agg(
        F.count(F.lit(1)).cast("long").alias("bookings"),
        F.percentile_approx("daily_spend", 0.5, accuracy).cast("double").alias("median_daily_spend"),
    )


def approx_ship_median_spend_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ship_median_spend(read_clean(spark, folder))


BOOKING_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in ("booking_id", "ship_cabins", "ship_crew", "lead_days", "nights",
                                           "cabins", "passengers")
                   else T.DoubleType() if c in ("occupancy", "income", "daily_spend", "satisfaction")
                   else T.StringType(), True) for c in BOOKING_COLUMNS]
)


def read_bookings_csv(spark: SparkSession, paths) -> DataFrame:
    """Bookings from CSV files with the declared types (dates as text) and the source file of each row."""
    return read_csv_typed(spark, paths, BOOKING_SCHEMA, with_file=True)


def bookings_rows_per_file(bookings_csv: DataFrame) -> DataFrame:
    return rows_per_file(bookings_csv)
