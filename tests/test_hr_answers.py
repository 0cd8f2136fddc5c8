import pytest

from tablewright.plans import hr, hr_answers


def test_each_number_is_a_rounded_row(spark):
    rows = [  # made-up employees with four distinct salaries
        (f"E{i}", f"Name {i}", "Sales", "Ada", "North", "2020/1/5", 1000.005 * i, 0.0, i, "Si", r)
        for i, r in ((1, 1.0), (2, 3.0), (3, 2.0), (4, None))]
    report = hr_answers.hr_answers(spark.createDataFrame(rows, hr.ROSTER_SCHEMA), as_of="2025-01-05").collect()
    found = {(r["source"], r["measure"], r["position"], r["label"]): r["value"] for r in report}
    assert len(found) == len(report)
    assert found["payroll_by_department", "payroll", 1, "Sales"] == pytest.approx(10000.05)
    assert found["active_payroll_total", "all_employees", None, None] == 4
    assert found["overtime_rating_correlation", "r", None, "moderate positive"] == 0.5
    assert found["overtime_rating_correlation", "rows_used", None, None] == 3
    assert found["tenure_by_branch", "mean_tenure_years", 1, "North"] == 5.0
    assert found["salary_quartiles", "employees", 4, "Q4"] == 1
    assert found["department_quartile_crosstab", "q1", None, "Sales"] == 1
    assert {r["question"] for r in report} == {1, 2, 3, 4, 5}
