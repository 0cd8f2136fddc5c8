"""Later extracts of the staff roster: merged into the stored HR model, and kept as a history.

An extract covers part of the staff. Merging it updates the employees it has, adds those that
are new and leaves the others alone; departments and branches keep their keys. The history has
one row per version of an employee, so department, branch or salary can be read for any date.
Both jobs build complete new tables and publish them at once, so a failed or stopped run leaves
the earlier ones as they were, and a repeated extract changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import dense_keys, enforce
from tablewright.operators.lookup import broadcast_if_small
from tablewright.plans.hr import (
    ROSTER_COLUMNS,
    STORED_TYPES,
    clean_roster,
    conform,
    employee_table,
    hr_violations,
    load_hr,
    prepare_roster,
)
from tablewright.session import in_parallel, materialize, new_output_dir
from tablewright.sources.store import TableStore
from tablewright.sources.tables import STAFF_ROSTER, STAFF_ROSTER_UPDATE, read_table

HISTORY = "employee_history"
#: The date from which each extract holds.
EXTRACT_DATES = {STAFF_ROSTER: "2025-11-01", STAFF_ROSTER_UPDATE: "2026-01-01"}


def require_one_row_each(rows: DataFrame, key: str, what: str) -> None:
    """Fail if a value of ``key`` has several rows; up to five of them are named."""
    several = rows.groupBy(key).count().where("count > 1").select(key).limit(5).collect()
    if several:
        raise ValueError(f"{what}: {', '.join(str(r[0]) for r in several)}")


def with_new_names(stored: DataFrame, found: DataFrame, key: str, name: str) -> DataFrame:
    """``stored`` and the rows of ``found`` whose ``name`` it lacks, which get the next keys in name order."""
    highest = stored.agg(F.max(key)).first()[0] or 0
    fresh = found.join(stored.select(F.col(name).alias("_known")), F.col(name).eqNullSafe(F.col("_known")), "left_anti")
    keyed = dense_keys(fresh, [F.col(name).asc_nulls_last()], key).withColumn(key, F.col(key) + F.lit(highest))
    return stored.unionByName(keyed.select(*stored.columns))


def merge_extract(spark: SparkSession, store_root: str, extract: DataFrame) -> DataFrame:
    """Merge a roster extract into the HR model stored at ``store_root``.

    Returns ``table_name, previous_rows, added_rows, updated_rows, stored_rows``. Fails before any
    write if an employee has different values within the extract, a department has two heads in
    it, or the merged tables break the model's contract.
    """
    store = TableStore(spark, store_root)
    before = {n: store.read(n) for n in ("departments", "branches", "employees")}
    rows = materialize(clean_roster(extract).select(*ROSTER_COLUMNS).distinct())
    require_one_row_each(rows, "employee_id", "employees with different values in one extract")
    heads = rows.select(F.col("department").alias("department_name"), "department_head").distinct()
    require_one_row_each(heads, "department_name", "departments with several heads in one extract")

    new_heads = heads.select(F.col("department_name").alias("_name"), F.col("department_head").alias("_head"))
    departments = before["departments"].join(broadcast_if_small(new_heads), F.col("department_name").eqNullSafe(F.col("_name")), "left")
    departments = departments.withColumn("department_head", F.coalesce("_head", "department_head")).drop("_name", "_head")
    model = {
        "departments": materialize(with_new_names(departments, heads, "id_department", "department_name")),
        "branches": materialize(with_new_names(
            before["branches"], rows.select(F.col("branch").alias("branch_name")).distinct(), "id_branch", "branch_name")),
    }
    extracted = materialize(conform(employee_table(rows, model["departments"], model["branches"]), STORED_TYPES))
    absent = before["employees"].join(extracted.select("employee_id"), "employee_id", "left_anti")
    model["employees"] = materialize(absent.unionByName(extracted))
    enforce(hr_violations(model))

    keys = {"departments": "id_department", "branches": "id_branch", "employees": "employee_id"}
    counts = dict(zip(model, in_parallel(lambda n: changes(before[n], model[n], keys[n]), model)))
    expected = {n: previous + added for n, (previous, added, _) in counts.items()}
    stored = store.publish(model, list(model), expected)
    return spark.createDataFrame(
        [(n, *counts[n], stored[n].stored) for n in model],
        "table_name string, previous_rows bigint, added_rows bigint, updated_rows bigint, stored_rows bigint")


def changes(before: DataFrame, after: DataFrame, key: str) -> tuple[int, int, int]:
    """Rows of ``before``, rows with a new ``key`` in ``after``, and rows of ``before`` with another value there."""
    whole = F.struct(*[F.col(c) for c in before.columns])
    old, new = before.select(key, whole.alias("old")), after.select(key, whole.alias("new"))
    row = old.join(new, key, "full").agg(
        F.count("old"), F.count_if(F.col("old").isNull()),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new")))).first()
    return tuple(row)


def extend_history(spark: SparkSession, store_root: str, extract: DataFrame, valid_from: str) -> DataFrame:
    """Add an extract that holds from ``valid_from`` to the history at ``store_root``; returns the stored history.

    An employee gets a new version if any column differs, after cleaning, from the version that
    holds on that date; missing salaries stay missing. Extracts come in order of date: one that
    would change the past fails.
    """
    start = F.to_date(F.lit(valid_from))
    rows = materialize(prepare_roster(extract).select(*ROSTER_COLUMNS).distinct())
    require_one_row_each(rows, "employee_id", "employees with different values in one extract")
    store = TableStore(spark, store_root)
    first = store.current_run() is None
    if first:
        before = rows.limit(0).withColumns({"valid_from": start, "valid_to": F.lit(None).cast("date"), "is_current": F.lit(True)})
    else:
        before = store.read(HISTORY)

    whole = F.struct(*ROSTER_COLUMNS)
    holds = (F.col("valid_from") <= start) & (F.col("valid_to").isNull() | (F.col("valid_to") > start))
    known = before.where(holds).select(F.col("employee_id").alias("_id"), whole.alias("_known"))
    same = F.col("employee_id").eqNullSafe(F.col("_id")) & whole.eqNullSafe(F.col("_known"))
    changed = materialize(rows.join(known, same, "left_anti"))
    n_changed = changed.count()
    if not n_changed and not first:
        return before
    latest = before.agg(F.max("valid_from").cast("string")).first()[0]
    if latest is not None and latest >= valid_from:
        raise ValueError(f"the history already has versions from {latest}; an extract from {valid_from} can't change it")

    ended = changed.select(F.col("employee_id").alias("_id"))
    closed = before.join(ended, F.col("employee_id").eqNullSafe(F.col("_id")), "left").withColumn(
        "valid_to", F.when(F.col("is_current") & F.col("_id").isNotNull(), start).otherwise(F.col("valid_to"))).drop("_id")
    opened = changed.withColumns({"valid_from": start, "valid_to": F.lit(None).cast("date")})
    history = closed.drop("is_current").unionByName(opened).withColumn("is_current", F.col("valid_to").isNull())
    store.publish({HISTORY: history}, [HISTORY], {HISTORY: before.count() + n_changed})
    return store.read(HISTORY)


def hr_incremental_roster_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the HR model from the roster, then merge the later extract into it."""
    root = new_output_dir(spark, "hr_model")
    load_hr(spark, read_table(spark, folder, STAFF_ROSTER), root)
    return merge_extract(spark, root, read_table(spark, folder, STAFF_ROSTER_UPDATE))


def hr_employee_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all employees over both extracts."""
    root = new_output_dir(spark, "hr_history")
    for table, valid_from in EXTRACT_DATES.items():
        history = extend_history(spark, root, read_table(spark, folder, table), valid_from)
    return history
