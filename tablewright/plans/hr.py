"""Staff roster job: profile, clean, normalize to three tables, validate, load, and answer payroll questions.

The roster is a flat HR file: one row per employee record, department and branch written out
in every row, copies, stray white space, a yes/no flag in any case, missing salaries and
ratings. Cleaning happens in a fixed order (copies are dropped before text is tidied, so case
variants survive as separate rows; the overall median is taken after the department fill).

Every ``*_query(spark, folder)`` function reads the roster from ``folder`` and returns the
answer as a DataFrame; the functions without that suffix are the reusable DataFrame steps.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.dates import with_dates
from tablewright.functions import (
    capitalize_text,
    correlation,
    correlation_direction,
    correlation_strength,
    format_amount,
    parse_date,
    percent_of,
    strip_text,
)
from tablewright.operators import (
    ForeignKey,
    TableContract,
    attach_key,
    dense_keys,
    drop_exact_copies,
    duplicate_totals,
    enforce,
    list_copies,
    model_violations,
    number_bounded,
    quantile_label,
    quantile_values,
    sum_or_zero,
)
from tablewright.operators.contracts import beyond_digits, outside_int32, too_long
from tablewright.operators.impute import fill_with_group_median
from tablewright.operators.profile import profile_report, type_name
from tablewright.session import in_parallel, materialize, new_output_dir
from tablewright.sources.files import read_csv_typed
from tablewright.sources.store import TableStore
from tablewright.sources.tables import STAFF_ROSTER, read_table

log = logging.getLogger(__name__)

ROSTER_COLUMNS = [
    "employee_id", "employee_name", "department", "department_head", "branch", "hire_date",
    "base_salary", "bonus_rate", "overtime_hours", "active", "rating",
]
ROSTER_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c in ("base_salary", "bonus_rate", "rating")
                  else T.LongType() if c == "overtime_hours" else T.StringType(), True)
    for c in ROSTER_COLUMNS
])
TEXT_COLUMNS = ["employee_name", "department", "department_head", "branch"]
CLEAN_COLUMNS = ROSTER_COLUMNS + ["bonus", "total_cost", "tenure_years"]
HIRE_DATE_FORMAT = "yyyy/M/d"
ACTIVE = "Si"
INACTIVE = "No"
QUARTILES = ["Q1", "Q2", "Q3", "Q4"]
EMPLOYEE_COLUMNS = [
    "employee_id", "employee_name", "id_department", "id_branch", "hire_date",
    "base_salary", "bonus_rate", "overtime_hours", "active", "rating",
]


def _as_of(as_of: str | None) -> Column:
    return F.current_date() if as_of is None else F.to_date(F.lit(as_of))


# ---------------------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------------------

def prepare_roster(roster: DataFrame, date_format: str = HIRE_DATE_FORMAT) -> DataFrame:
    """Cleaning steps 1-4: drop exact copies, normalize the flag, parse hire dates, strip text."""
    return tidy_rows(drop_exact_copies(roster), date_format)


def tidy_rows(roster: DataFrame, date_format: str = HIRE_DATE_FORMAT) -> DataFrame:
    """Cleaning steps 2-4, for answers that copies of a row don't change, such as distinct names."""
    df = roster.withColumn("active", capitalize_text(strip_text("active")))
    df = with_dates(df, {"hire_date": parse_date("hire_date", date_format, what="hire_date")})
    return df.withColumns({c: strip_text(c) for c in TEXT_COLUMNS})


def impute_salaries(prepared: DataFrame, source: str | None = None) -> DataFrame:
    """Step 5: a missing salary takes its department's exact median, else the overall one."""
    return fill_with_group_median(prepared, "base_salary", "department", source=source, group_label="department")


def derive_costs(df: DataFrame, as_of: str | None = None) -> DataFrame:
    """Step 6: bonus, total monthly cost and tenure in years (whole days / 365.25)."""
    return df.withColumns({
        "bonus": F.col("base_salary") * F.col("bonus_rate"),
        "total_cost": F.col("base_salary") + F.col("base_salary") * F.col("bonus_rate"),
        "tenure_years": F.datediff(_as_of(as_of), F.col("hire_date")) / F.lit(365.25),
    })


def clean_roster(roster: DataFrame, as_of: str | None = None, date_format: str = HIRE_DATE_FORMAT) -> DataFrame:
    """The cleaned roster: 14 columns, one row per kept row. ``as_of`` defaults to today."""
    prepared = materialize(prepare_roster(roster, date_format))
    filled = impute_salaries(prepared)
    return derive_costs(filled, as_of).select(*CLEAN_COLUMNS)


def clean_roster_query(spark: SparkSession, folder: str) -> DataFrame:
    return clean_roster(read_table(spark, folder, STAFF_ROSTER))


# ---------------------------------------------------------------------------------------------
# Third normal form: departments, branches, employees
# ---------------------------------------------------------------------------------------------

def department_dimension(clean: DataFrame) -> DataFrame:
    """Distinct (department, head) pairs keyed in name order; dense_keys reads from a checkpoint."""
    pairs = clean.select("department", "department_head").distinct()
    keyed = dense_keys(pairs, [F.col("department").asc_nulls_last(), F.col("department_head").asc_nulls_last()],
                       "id_department")
    return keyed.select("id_department", F.col("department").alias("department_name"), "department_head")


def branch_dimension(clean: DataFrame) -> DataFrame:
    names = clean.select("branch").distinct()
    keyed = dense_keys(names, [F.col("branch").asc_nulls_last()], "id_branch")
    return keyed.select("id_branch", F.col("branch").alias("branch_name"))


def employee_table(clean: DataFrame, departments: DataFrame, branches: DataFrame) -> DataFrame:
    """Cleaned rows with department/head and branch replaced by their keys; row count unchanged."""
    with_dep = attach_key(clean, departments, "id_department",
                          [("department", "department_name"), ("department_head", "department_head")])
    with_branch = attach_key(with_dep, branches, "id_branch", [("branch", "branch_name")])
    return with_branch.select(*EMPLOYEE_COLUMNS)


def missing_key_counts(employees: DataFrame) -> DataFrame:
    """Rows whose department or branch key lookup failed (one row)."""
    return employees.agg(
        F.count_if(F.col("id_department").isNull()).alias("missing_department"),
        F.count_if(F.col("id_branch").isNull()).alias("missing_branch"),
        F.count_if(F.col("id_department").isNull() | F.col("id_branch").isNull()).alias("rows_with_missing_key"),
    )


def normalize(clean: DataFrame) -> dict[str, DataFrame]:
    """The three tables of the HR model, parents first."""
    clean = materialize(clean)
    departments, branches = in_parallel(lambda build: build(clean), [department_dimension, branch_dimension])
    return {"departments": departments, "branches": branches, "employees": employee_table(clean, departments, branches)}


def hr_departments_query(spark: SparkSession, folder: str) -> DataFrame:
    return department_dimension(tidy_rows(read_table(spark, folder, STAFF_ROSTER)))


def hr_branches_query(spark: SparkSession, folder: str) -> DataFrame:
    return branch_dimension(tidy_rows(read_table(spark, folder, STAFF_ROSTER)))


def hr_employees_query(spark: SparkSession, folder: str) -> DataFrame:
    employees = normalize(clean_roster_query(spark, folder))["employees"]
    missing = missing_key_counts(employees).first()["rows_with_missing_key"]
    log.log(logging.WARNING if missing else logging.INFO, "employees without a department or branch key: %d", missing)
    return employees


# ---------------------------------------------------------------------------------------------
# Contract, validation and load
# ---------------------------------------------------------------------------------------------

HR_RULES = ["columns", "primary_key", "unique_name", "not_null", "foreign_key", "lower_bound",
            "allowed_values", "type_fit"]


def hr_contracts() -> list[TableContract]:
    """Column lists, keys and checks of the HR model (the stored types are in ``STORED_TYPES``)."""
    return [
        TableContract(
            name="departments", columns=["id_department", "department_name", "department_head"],
            key="id_department", unique_name="department_name",
            row_rules={"type_fit": [too_long("department_name", 100), too_long("department_head", 150)]},
        ),
        TableContract(
            name="branches", columns=["id_branch", "branch_name"], key="id_branch", unique_name="branch_name",
            row_rules={"type_fit": [too_long("branch_name", 100)]},
        ),
        TableContract(
            name="employees", columns=EMPLOYEE_COLUMNS, key="employee_id", optional=["rating"],
            foreign_keys=[ForeignKey("id_department", "departments", "id_department"),
                          ForeignKey("id_branch", "branches", "id_branch")],
            row_rules={
                "lower_bound": [F.round("base_salary", 2) < 0, F.round("bonus_rate", 4) < 0, F.col("overtime_hours") < 0],
                "allowed_values": [~F.col("active").isin(ACTIVE, INACTIVE)],
                "type_fit": [too_long("employee_id", 10), too_long("employee_name", 150), too_long("active", 2),
                             beyond_digits("base_salary", 10, 2), beyond_digits("rating", 3, 2),
                             outside_int32("overtime_hours")],
            },
        ),
    ]


def hr_violations(model: dict[str, DataFrame]) -> DataFrame:
    return model_violations(hr_contracts(), model, HR_RULES)


def hr_contract_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    return hr_violations(normalize(clean_roster_query(spark, folder)))


# Stored column types of the HR model.
STORED_TYPES = {"base_salary": "decimal(12,2)", "bonus_rate": "decimal(8,4)", "rating": "decimal(5,2)",
                "hire_date": "date"}


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to their stored types (decimal rounding is half away from zero)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


def load_model(
    spark: SparkSession,
    model: dict[str, DataFrame],
    violations: DataFrame,
    store_root: str,
    types: dict[str, str],
    after_table=None,
    beside: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate, then publish the model atomically and reconcile; returns (table_name, source_rows, stored_rows).

    The tables in ``beside`` are published in the same commit, as they are.
    """
    enforce(violations)
    conformed = {n: conform(df, types) for n, df in model.items()} | (beside or {})
    order = list(conformed)
    counts = TableStore(spark, store_root).publish(conformed, order, after_table=after_table)
    return spark.createDataFrame([(n, *counts[n]) for n in order],
                                 "table_name string, source_rows bigint, stored_rows bigint")


def load_hr(spark: SparkSession, roster: DataFrame, store_root: str, as_of: str | None = None) -> DataFrame:
    """Whole HR job: clean, normalize, validate, write departments and branches before employees, reconcile."""
    model = normalize(clean_roster(roster, as_of))
    # employees are checked, counted and written: build them once
    model["employees"] = materialize(model["employees"])
    return load_model(spark, model, hr_violations(model), store_root, STORED_TYPES)


def hr_load_query(spark: SparkSession, folder: str) -> DataFrame:
    return load_hr(spark, read_table(spark, folder, STAFF_ROSTER), new_output_dir(spark, "hr_model"))


# ---------------------------------------------------------------------------------------------
# Profiles and quality comparisons
# ---------------------------------------------------------------------------------------------

def hr_profile(roster: DataFrame) -> DataFrame:
    return profile_report(roster, ["active"])


def write_report(report: DataFrame, location: str) -> DataFrame:
    """Store a report as a table, replacing an earlier one, and return it as stored."""
    report.write.mode("overwrite").parquet(location)
    return report.sparkSession.read.parquet(location)


def hr_profile_report_query(spark: SparkSession, folder: str) -> DataFrame:
    report = hr_profile(read_table(spark, folder, STAFF_ROSTER))
    return write_report(report, new_output_dir(spark, "hr_profile"))


def _quality_figures(df: DataFrame, side: str) -> DataFrame:
    totals = duplicate_totals(df)
    counts = df.agg(
        F.count_if(F.col("base_salary").isNull()).alias("null_salaries"),
        F.count_if(F.col("rating").isNull()).alias("null_ratings"),
        F.count_distinct("active").alias("active_values"),
    )
    date_type = type_name(df.schema["hire_date"].dataType)
    joined = totals.withColumn("_k", F.lit(1)).join(counts.withColumn("_k", F.lit(1)), "_k")
    cells = [
        ("rows", F.col("rows_before")), ("duplicates", F.col("removed")),
        ("null_salaries", F.col("null_salaries")), ("null_ratings", F.col("null_ratings")),
        ("active_values", F.col("active_values")), ("hire_date_type", F.lit(date_type)),
        ("columns", F.lit(len(df.columns))),
    ]
    return joined.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(m).alias("metric"), v.cast("string").alias(side)) for i, (m, v) in enumerate(cells)
    ])).alias("_c")).select("_c.*")


def before_after(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Seven quality figures of the raw and the cleaned roster, side by side, as text."""
    before = _quality_figures(raw, "before")
    after = _quality_figures(clean, "after").drop("metric")
    return before.join(after, "_i").orderBy("_i").select("metric", "before", "after")


def hr_before_after_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, STAFF_ROSTER)
    return before_after(raw, clean_roster(raw))


def hr_flag_values_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, STAFF_ROSTER)
    deduped = drop_exact_copies(raw)
    clean = prepare_roster(raw)
    stages = [("raw", deduped), ("clean", clean)]
    frames = [df.groupBy(F.col("active").alias("value_text")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(stage).alias("stage"), "value_text", "rows") for stage, df in stages]
    return frames[0].unionByName(frames[1])


def hr_missing_values_query(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare_roster(read_table(spark, folder, STAFF_ROSTER))
    return prepared.where(F.col("base_salary").isNull() | F.col("rating").isNull()).select(
        "employee_id", "employee_name", "department", "base_salary", "rating")


def salary_imputation_audit(roster: DataFrame) -> DataFrame:
    """Rows whose salary was imputed, the value used and whether it came from the department or overall."""
    prepared = materialize(prepare_roster(roster))
    filled = impute_salaries(prepared, source="salary_source")
    return filled.where(F.col("salary_source").isNotNull()).select(
        "employee_id", "department", F.col("base_salary").alias("imputed_salary"), F.col("salary_source").alias("source"))


def salary_imputation_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    return salary_imputation_audit(read_table(spark, folder, STAFF_ROSTER))


def duplicate_row_listing_query(spark: SparkSession, folder: str) -> DataFrame:
    return list_copies(read_table(spark, folder, STAFF_ROSTER))


# ---------------------------------------------------------------------------------------------
# Payroll questions
# ---------------------------------------------------------------------------------------------

def payroll_by_department(clean: DataFrame) -> DataFrame:
    """Monthly cost of active staff per department, largest first (departments are a bounded set)."""
    active = clean.where((F.col("active") == ACTIVE) & F.col("department").isNotNull())
    per_dep = active.groupBy("department").agg(
        F.count(F.lit(1)).cast("long").alias("active_employees"),
        sum_or_zero("total_cost").cast("double").alias("payroll"),
    )
    return number_bounded(per_dep, [F.desc("payroll"), F.asc("department")])


def payroll_by_department_query(spark: SparkSession, folder: str) -> DataFrame:
    return payroll_by_department(clean_roster_query(spark, folder))


def active_payroll_total(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count_if(F.col("active") == ACTIVE).cast("long").alias("active_employees"),
        F.count(F.lit(1)).cast("long").alias("all_employees"),
        sum_or_zero(F.when((F.col("active") == ACTIVE) & F.col("department").isNotNull(), F.col("total_cost")))
        .cast("double").alias("total_payroll"),
    )


def active_payroll_total_query(spark: SparkSession, folder: str) -> DataFrame:
    return active_payroll_total(clean_roster_query(spark, folder))


def correlation_report(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r of ``x`` and ``y`` over complete pairs, rows used and ignored, and its labels."""
    used = F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = df.agg(
        used.cast("long").alias("rows_used"),
        (F.count(F.lit(1)) - used).cast("long").alias("rows_ignored"),
        correlation(x, y).cast("double").alias("r"),
    )
    return agg.withColumns({"strength": correlation_strength("r"), "direction": correlation_direction("r")})


def overtime_rating_correlation_query(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_report(prepare_roster(read_table(spark, folder, STAFF_ROSTER)), "overtime_hours", "rating")


def tenure_by_branch(clean: DataFrame) -> DataFrame:
    """Mean tenure per branch for all staff, highest first."""
    per_branch = clean.where(F.col("branch").isNotNull()).groupBy("branch").agg(
        F.count(F.lit(1)).cast("long").alias("employees"),
        F.avg("tenure_years").alias("mean_tenure_years"),
    )
    return number_bounded(per_branch, [F.desc_nulls_last("mean_tenure_years"), F.asc("branch")])


def tenure_by_branch_query(spark: SparkSession, folder: str) -> DataFrame:
    return tenure_by_branch(derive_costs(prepare_roster(read_table(spark, folder, STAFF_ROSTER))))


def payroll_with_copies(roster: DataFrame) -> DataFrame:
    """Active payroll of the roster as read: copies kept, text not stripped, no overall fallback."""
    df = roster.withColumn("_active", capitalize_text(strip_text("active")))
    filled = fill_with_group_median(df, "base_salary", "department", fallback=False)
    cost = F.col("base_salary") * (F.lit(1.0) + F.col("bonus_rate"))
    return filled.agg(
        F.count(F.lit(1)).cast("long").alias("rows_before"),
        sum_or_zero(F.when(F.col("_active") == ACTIVE, cost)).cast("double").alias("payroll_with_duplicates"),
    )


def duplicate_payroll_impact(roster: DataFrame, as_of: str | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Payroll with and without copies; ``clean`` is the cleaned ``roster`` if it is at hand."""
    clean = clean_roster(roster, as_of) if clean is None else clean
    with_copies = payroll_with_copies(roster).withColumn("_k", F.lit(1))
    without = active_payroll_total(clean).select(
        F.col("all_employees").alias("rows_after"), F.col("total_payroll").alias("payroll_without_duplicates")
    ).withColumn("_k", F.lit(1))
    joined = with_copies.join(without, "_k")
    gap = F.col("payroll_with_duplicates") - F.col("payroll_without_duplicates")
    return joined.select(
        "rows_before", "rows_after", "payroll_with_duplicates", "payroll_without_duplicates",
        gap.alias("gap"), percent_of(gap, "payroll_with_duplicates").alias("gap_pct"),
    )


def duplicate_payroll_impact_query(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_payroll_impact(read_table(spark, folder, STAFF_ROSTER))


def salary_quartile_labels(clean: DataFrame) -> DataFrame:
    """Every row with its salary quartile; edges are exact percentiles and must be distinct."""
    edges = quantile_values(clean, "base_salary", [0.0, 0.25, 0.5, 0.75, 1.0])
    return clean.select("employee_id", "department", "base_salary",
                        quantile_label("base_salary", edges, QUARTILES).alias("quartile"))


def salary_quartile_labels_query(spark: SparkSession, folder: str) -> DataFrame:
    return salary_quartile_labels(clean_roster_query(spark, folder))


def bucket_summary(labeled: DataFrame, label: str, value: str, labels: Sequence[str], count_name: str,
                   min_name: str, max_name: str) -> DataFrame:
    """Always one row per label, in label order: count (0 if empty) and the value range (null if empty)."""
    spark = labeled.sparkSession
    per = labeled.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"), F.min(value).alias("_min"), F.max(value).alias("_max"))
    domain = spark.createDataFrame([(i + 1, lab) for i, lab in enumerate(labels)], f"position bigint, {label} string")
    joined = domain.join(per, label, "left")
    return joined.select(
        "position", label, F.coalesce("_n", F.lit(0)).cast("long").alias(count_name),
        F.col("_min").alias(min_name), F.col("_max").alias(max_name),
    ).orderBy("position")


def salary_quartiles(labeled: DataFrame) -> DataFrame:
    """Headcount and salary range of each quartile, always four rows."""
    return bucket_summary(labeled, "quartile", "base_salary", QUARTILES, "employees", "min_salary", "max_salary")


def salary_quartiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return salary_quartiles(salary_quartile_labels(clean_roster_query(spark, folder)))


def top_quartile_departments(labeled: DataFrame) -> DataFrame:
    """Headcount in the top salary quartile per department, most first."""
    top = labeled.where((F.col("quartile") == QUARTILES[-1]) & F.col("department").isNotNull())
    per = top.groupBy("department").agg(F.count(F.lit(1)).cast("long").alias("employees"))
    return number_bounded(per, [F.desc("employees"), F.asc("department")])


def top_quartile_departments_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_quartile_departments(salary_quartile_labels(clean_roster_query(spark, folder)))


def department_quartile_crosstab(labeled: DataFrame) -> DataFrame:
    known = labeled.where(F.col("department").isNotNull() & F.col("quartile").isNotNull())
    return known.groupBy("department").agg(
        *[F.count_if(F.col("quartile") == q).cast("long").alias(q.lower()) for q in QUARTILES])


def department_quartile_crosstab_query(spark: SparkSession, folder: str) -> DataFrame:
    return department_quartile_crosstab(salary_quartile_labels(clean_roster_query(spark, folder)))


def payroll_text_summary(clean: DataFrame) -> DataFrame:
    """Department payrolls and the grand total (position 0, department null) as display text."""
    per_dep = payroll_by_department(clean).select(
        "position", "department", format_amount("payroll", 2).alias("payroll_text"))
    total = active_payroll_total(clean).select(
        F.lit(0).cast("long").alias("position"), F.lit(None).cast("string").alias("department"),
        format_amount("total_payroll", 2).alias("payroll_text"))
    return total.unionByName(per_dep)


def payroll_text_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return payroll_text_summary(clean_roster_query(spark, folder))


def approx_salary_quartile_edges(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartile edges from a bounded-memory sketch: rank error at most n / ``accuracy``."""
    probs = [0.25, 0.5, 0.75]
    agg = clean.agg(F.percentile_approx("base_salary", probs, accuracy).alias("_e"),
                    F.count("base_salary").cast("long").alias("n"))
    nulls = F.array(*[F.lit(None).cast("double") for _ in probs])
    cells = F.arrays_zip(F.array(*[F.lit(p) for p in probs]), F.coalesce(F.col("_e").cast("array<double>"), nulls))
    return agg.select(F.inline(cells), "n").toDF("quantile", "edge", "n")


def approx_salary_quartile_edges_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_salary_quartile_edges(clean_roster_query(spark, folder))


def read_roster_csv(spark: SparkSession, paths) -> DataFrame:
    """The roster from its CSV export: declared types, missing-value tokens as null, bad numbers fail."""
    return read_csv_typed(spark, paths, ROSTER_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Salary model: predict missing salaries from employee attributes
# ---------------------------------------------------------------------------------------------

# Attribute groupings the salary model chooses from; the first (department alone) is also the
# fallback for a group the chosen grouping never saw in training.
SALARY_GROUPINGS = [
    ["department"],
    ["department", "branch"],
    ["department", "hire_year"],
    ["department", "bonus_rate"],
    ["department", "active"],
]


def _salary_features(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn("hire_year", F.year("hire_date"))


def predict_missing_salaries(roster: DataFrame, groupings: Sequence[Sequence[str]] = SALARY_GROUPINGS) -> DataFrame:
    """Fit a group-median salary model on roster rows with a salary and predict every row without one.

    Rows go through cleaning steps 1-4 first (copies dropped, flag, dates and text tidied). The
    grouping with the least held-out absolute error is chosen; rows of a group it never saw
    fall back to their department, then to the overall median. Returns
    (employee_id, department, predicted_salary) for each row whose salary is missing.
    """
    from tablewright.operators.regression import fit_group_median

    rows = materialize(_salary_features(prepare_roster(roster)))
    model = fit_group_median(rows.where(F.col("base_salary").isNotNull()), "base_salary", groupings, "employee_id")
    missing = rows.where(F.col("base_salary").isNull())
    return model.predict(missing, "predicted_salary").select(
        "employee_id", "department", F.col("predicted_salary").cast("double"))
