import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.plans import hr, hr_sql
from tests.oracle import assert_same_rows

CASES = [
    (hr.clean_roster_query, hr_sql.CLEAN_ROSTER_SQL),
    (hr.payroll_by_department_query, hr_sql.PAYROLL_BY_DEPARTMENT_SQL),
    (hr.active_payroll_total_query, hr_sql.ACTIVE_PAYROLL_TOTAL_SQL),
    (hr.hr_departments_query, hr_sql.HR_DEPARTMENTS_SQL),
    (hr.hr_branches_query, hr_sql.HR_BRANCHES_SQL),
    (hr.hr_employees_query, hr_sql.HR_EMPLOYEES_SQL),
    (hr.salary_quartile_labels_query, hr_sql.SALARY_QUARTILE_LABELS_SQL),
    (hr.salary_quartiles_query, hr_sql.SALARY_QUARTILES_SQL),
    (hr.department_quartile_crosstab_query, hr_sql.DEPARTMENT_QUARTILE_CROSSTAB_SQL),
    (hr.duplicate_payroll_impact_query, hr_sql.DUPLICATE_PAYROLL_IMPACT_SQL),
    (hr.hr_missing_values_query, hr_sql.HR_MISSING_VALUES_SQL),
    (hr.hr_flag_values_query, hr_sql.HR_FLAG_VALUES_SQL),
    (hr.duplicate_row_listing_query, hr_sql.DUPLICATE_ROW_LISTING_SQL),
    (hr.salary_imputation_audit_query, hr_sql.SALARY_IMPUTATION_AUDIT_SQL),
    (hr.hr_before_after_query, hr_sql.HR_BEFORE_AFTER_SQL),
    (hr.tenure_by_branch_query, hr_sql.TENURE_BY_BRANCH_SQL),
    (hr.top_quartile_departments_query, hr_sql.TOP_QUARTILE_DEPARTMENTS_SQL),
    (hr.payroll_text_summary_query, hr_sql.PAYROLL_TEXT_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_folder, query, sql):
    assert_same_rows(query(spark, small_folder), sql, small_folder)


@pytest.mark.parametrize("query,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, query, sql):
    assert_same_rows(query(spark, odd_folder), sql, odd_folder)


def _roster(spark, rows):
    """A roster from rows the tests make up (invented employees, not real people)."""
    schema = ("employee_id string, employee_name string, department string, department_head string, branch string, "
              "hire_date string, base_salary double, bonus_rate double, overtime_hours bigint, active string, "
              "rating double")
    return spark.createDataFrame(rows, schema)


def test_cleaning_order_and_imputation(spark):
    # made-up employees with a copy, stray white space, mixed-case flags and missing salaries
    rows = [
        ("E1", " Ana ", "Sales", "Head", "North", "2020/1/2", 100.0, 0.1, 1, " si ", 4.0),
        ("E1", " Ana ", "Sales", "Head", "North", "2020/1/2", 100.0, 0.1, 1, " si ", 4.0),  # exact copy
        ("E2", "Bo", "\tSales", "Head", "North", "2021/01/02", None, 0.0, 0, "NO", None),
        ("E3", "Cy", "Sales", "Head", "North", "2021/01/02", 300.0, 0.0, 0, "Si", 3.0),
        ("E4", "Di", "Empty", "Head", "North", "2021/01/02", None, 0.0, 0, "Si", 3.0),
        ("E5", "Ed", None, "Head", "North", "2021/01/02", None, 0.0, 0, "Si", 3.0),
    ]
    clean = hr.clean_roster(_roster(spark, rows), as_of="2022-01-02")
    got = {r["employee_id"]: r for r in clean.collect()}
    assert len(got) == 5
    assert got["E1"]["employee_name"] == "Ana" and got["E1"]["active"] == "Si"
    assert got["E1"]["hire_date"] == datetime.date(2020, 1, 2)
    assert got["E2"]["department"] == "Sales" and got["E2"]["base_salary"] == 200.0 and got["E2"]["active"] == "No"
    # no salary in the department: median of all salaries after the department fill (100, 200, 300)
    assert got["E4"]["base_salary"] == 200.0 and got["E5"]["base_salary"] == 200.0
    assert got["E1"]["total_cost"] == pytest.approx(110.0)
    assert got["E1"]["tenure_years"] == pytest.approx(731 / 365.25)


def test_audit_lists_every_missing_salary(spark):
    # made-up employees, first without any salary at all
    rows = [(f"E{i}", "A", dep, "H", "B", "2020/1/2", None, 0.0, 0, "Si", None) for i, dep in enumerate(["Sales", "Legal", None])]
    audit = hr.salary_imputation_audit(_roster(spark, rows))
    assert sorted(map(tuple, audit.collect())) == [("E0", "Sales", None, "overall"), ("E1", "Legal", None, "overall"), ("E2", None, None, "overall")]
    paid = ("E9", "A", "Sales", "H", "B", "2020/1/2", 70.0, 0.0, 0, "Si", None)
    audit = hr.salary_imputation_audit(_roster(spark, [*rows, paid]))
    assert sorted(map(tuple, audit.collect())) == [("E0", "Sales", 70.0, "department"), ("E1", "Legal", 70.0, "overall"), ("E2", None, 70.0, "overall")]


def test_bad_hire_date_fails_the_job(spark):
    rows = [("E1", "A", "S", "H", "B", "2020-01-02", 1.0, 0.0, 0, "Si", None)]
    with pytest.raises(Exception, match="hire_date"):
        hr.clean_roster(_roster(spark, rows)).collect()


def test_equal_quartile_edges_fail(spark):
    rows = [(f"E{i}", "A", "S", "H", "B", "2020/1/2", 5.0, 0.0, 0, "Si", None) for i in range(6)]
    with pytest.raises(ValueError, match="not distinct"):
        hr.salary_quartile_labels(hr.clean_roster(_roster(spark, rows)))


def test_correlation_undefined_for_constant_column(spark):
    rows = [(f"E{i}", "A", "S", "H", "B", "2020/1/2", 5.0, 0.0, 3, "Si", float(i)) for i in range(4)]
    out = hr.correlation_report(hr.clean_roster(_roster(spark, rows)), "overtime_hours", "rating").collect()[0]
    assert out["rows_used"] == 4 and out["r"] is None and out["strength"] is None and out["direction"] is None
