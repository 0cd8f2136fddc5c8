"""Reference SQL (DuckDB dialect) for the raw-table profiles, used by the tests as a second opinion."""

TABLE_SHAPES_SQL = """
SELECT 'staff_roster' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(11 AS BIGINT) AS columns FROM staff_roster
UNION ALL SELECT 'cruise_bookings', count(*), 20 FROM cruise_bookings
UNION ALL SELECT 'store_receipts', count(*), 15 FROM store_receipts
"""

DUPLICATE_SUMMARY_SQL = """
SELECT 'staff_roster' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM staff_roster)) AS BIGINT) AS rows_after,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staff_roster)) AS BIGINT) AS removed
FROM staff_roster
UNION ALL
SELECT 'cruise_bookings', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM cruise_bookings)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cruise_bookings))
FROM cruise_bookings
UNION ALL
SELECT 'store_receipts', count(*), (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM store_receipts)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM store_receipts))
FROM store_receipts
"""

# Numeric columns of the raw roster and bookings.
NUMERIC_COLUMNS = {
    "staff_roster": ["base_salary", "bonus_rate", "overtime_hours", "rating"],
    "cruise_bookings": ["booking_id", "ship_cabins", "ship_crew", "lead_days", "nights", "cabins", "passengers",
                        "occupancy", "income", "daily_spend", "satisfaction"],
}

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count,
       CAST(avg({c}) AS DOUBLE) AS mean, CAST(stddev_samp({c}) AS DOUBLE) AS std, CAST(min({c}) AS DOUBLE) AS min,
       CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM {t}"""
    for t, cols in NUMERIC_COLUMNS.items() for c in cols
)

HR_PROFILE_REPORT_SQL = """
SELECT 'rows' AS metric, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS value_text,
       CAST(count(*) AS BIGINT) AS count FROM staff_roster
UNION ALL SELECT 'columns', NULL, NULL, 11
UNION ALL SELECT 'duplicates', NULL, NULL, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staff_roster))
  FROM staff_roster
UNION ALL SELECT 'nulls', column_name, NULL, nulls FROM (
  UNPIVOT (SELECT count(*) - count(employee_id) AS employee_id, count(*) - count(employee_name) AS employee_name,
                  count(*) - count(department) AS department, count(*) - count(department_head) AS department_head,
                  count(*) - count(branch) AS branch, count(*) - count(hire_date) AS hire_date,
                  count(*) - count(base_salary) AS base_salary, count(*) - count(bonus_rate) AS bonus_rate,
                  count(*) - count(overtime_hours) AS overtime_hours, count(*) - count(active) AS active,
                  count(*) - count(rating) AS rating FROM staff_roster)
  ON COLUMNS(*) INTO NAME column_name VALUE nulls)
UNION ALL SELECT 'type', c, t, NULL FROM (VALUES ('employee_id', 'string'), ('employee_name', 'string'),
  ('department', 'string'), ('department_head', 'string'), ('branch', 'string'), ('hire_date', 'string'),
  ('base_salary', 'double'), ('bonus_rate', 'double'), ('overtime_hours', 'bigint'), ('active', 'string'),
  ('rating', 'double')) v(c, t)
UNION ALL SELECT 'frequency', 'active', active, count(*) FROM staff_roster GROUP BY active
"""

# Every row gives each ordered pair of its columns; rows beyond the most frequent partner of a value are exceptions.
COLUMN_DEPENDENCIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, determinant, dependent, count(*) AS determinant_values, CAST(sum(rows - most) AS BIGINT) AS exceptions
FROM (
  SELECT determinant, dependent, v, sum(n) AS rows, max(n) AS most
  FROM (
    WITH u AS (
      SELECT id, c, v FROM (SELECT row_number() OVER () AS id, CAST(COLUMNS(*) AS VARCHAR) FROM {t})
      UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (id)))))
    SELECT a.c AS determinant, b.c AS dependent, a.v AS v, b.v AS w, count(*) AS n
    FROM u a JOIN u b ON a.id = b.id AND a.c <> b.c GROUP BY ALL)
  GROUP BY ALL)
GROUP BY ALL""" for t in ("staff_roster", "cruise_bookings", "store_receipts"))
