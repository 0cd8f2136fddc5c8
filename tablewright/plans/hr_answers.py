"""All business questions about the staff roster, answered in one run and saved as one table.

The answers come from the same functions as the single reports in ``tablewright.plans.hr``; here
each number becomes a row of its own, rounded for display.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import round_half_even
from tablewright.plans import hr
from tablewright.session import materialize, new_output_dir
from tablewright.sources.tables import STAFF_ROSTER, read_table

LABELS = ("department", "branch", "quartile")
CORRELATION_DIGITS, DIGITS = 4, 2


def answer_rows(answer: DataFrame, question: int, source: str) -> DataFrame:
    """``question, source, measure, label, position, value``: one row per row and numeric column of ``answer``.

    The label is the row's department, branch or quartile, and for a correlation its strength and direction.
    """
    text = next((F.col(c) for c in LABELS if c in answer.columns), F.lit(None).cast("string"))
    position = F.col("position") if "position" in answer.columns else F.lit(None)
    numbers = [f.name for f in answer.schema if isinstance(f.dataType, T.NumericType) and f.name != "position"]
    cells = [
        F.struct(
            F.lit(c).alias("measure"), (F.concat_ws(" ", "strength", "direction") if c == "r" else text).alias("label"),
            round_half_even(F.col(c).cast("double"), CORRELATION_DIGITS if c == "r" else DIGITS).alias("value"))
        for c in numbers]
    rows = answer.select(position.cast("long").alias("position"), F.explode(F.array(*cells)).alias("cell"))
    unknown = (F.col("cell.measure") == "r") & F.col("cell.value").isNull()
    return rows.select(
        F.lit(question).cast("long").alias("question"), F.lit(source).alias("source"), "cell.measure",
        F.when(~unknown, F.col("cell.label")).alias("label"), "position", "cell.value")


def hr_answers(roster: DataFrame, as_of: str | None = None) -> DataFrame:
    """Payroll, overtime and rating, tenure, the cost of copies, and salary quartiles, as one table."""
    clean = materialize(hr.clean_roster(roster, as_of))
    labeled = materialize(hr.salary_quartile_labels(clean))
    answers = [
        (1, "payroll_by_department", hr.payroll_by_department(clean)),
        (1, "active_payroll_total", hr.active_payroll_total(clean)),
        (2, "overtime_rating_correlation", hr.correlation_report(clean, "overtime_hours", "rating")),
        (3, "tenure_by_branch", hr.tenure_by_branch(clean)),
        (4, "duplicate_payroll_impact", hr.duplicate_payroll_impact(roster, as_of, clean)),
        (5, "salary_quartiles", hr.salary_quartiles(labeled)),
        (5, "top_quartile_departments", hr.top_quartile_departments(labeled)),
        (5, "department_quartile_crosstab", hr.department_quartile_crosstab(labeled)),
    ]
    return reduce(DataFrame.unionByName, [answer_rows(df, question, source) for question, source, df in answers])


def hr_answers_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return hr.write_report(hr_answers(read_table(spark, folder, STAFF_ROSTER)), new_output_dir(spark, "hr_answers"))
