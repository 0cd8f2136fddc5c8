"""Reference SQL (DuckDB dialect) for the staff roster answers, used by the tests as a second opinion.

Each constant computes one answer from a view named ``staff_roster``; the cleaned roster is a
shared common table expression.
"""

# Unicode white space removed by stripping, as a DuckDB expression (same set as text.WHITESPACE).
WHITESPACE_SQL = (
    "(chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)"
    "||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)"
    "||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))"
)

PREPARED_ROSTER_SQL = f"""
SELECT employee_id,
       trim(employee_name, {WHITESPACE_SQL}) AS employee_name,
       trim(department, {WHITESPACE_SQL}) AS department,
       trim(department_head, {WHITESPACE_SQL}) AS department_head,
       trim(branch, {WHITESPACE_SQL}) AS branch,
       CAST(strptime(hire_date, '%Y/%m/%d') AS DATE) AS hire_date,
       base_salary, bonus_rate, overtime_hours,
       upper(substr(trim(active, {WHITESPACE_SQL}), 1, 1)) || lower(substr(trim(active, {WHITESPACE_SQL}), 2)) AS active,
       rating
FROM (SELECT DISTINCT * FROM staff_roster)
"""

CLEAN_ROSTER_SQL = f"""
WITH prep AS ({PREPARED_ROSTER_SQL}),
dep AS (SELECT department, quantile_cont(base_salary, 0.5) AS m FROM prep
        WHERE department IS NOT NULL AND base_salary IS NOT NULL GROUP BY department),
f1 AS (SELECT p.* REPLACE (coalesce(p.base_salary, dep.m) AS base_salary)
       FROM prep p LEFT JOIN dep ON p.department = dep.department),
f2 AS (SELECT * REPLACE (coalesce(base_salary, (SELECT quantile_cont(base_salary, 0.5) FROM f1)) AS base_salary)
       FROM f1)
SELECT employee_id, employee_name, department, department_head, branch, hire_date, base_salary, bonus_rate,
       overtime_hours, active, rating,
       base_salary * bonus_rate AS bonus,
       base_salary + base_salary * bonus_rate AS total_cost,
       datediff('day', hire_date, current_date) / 365.25 AS tenure_years
FROM f2
"""

PAYROLL_BY_DEPARTMENT_SQL = f"""
WITH c AS ({CLEAN_ROSTER_SQL}),
d AS (SELECT department, count(*) AS active_employees, coalesce(sum(total_cost), 0) AS payroll
      FROM c WHERE active = 'Si' AND department IS NOT NULL GROUP BY department)
SELECT CAST(row_number() OVER (ORDER BY payroll DESC, department) AS BIGINT) AS position,
       department, CAST(active_employees AS BIGINT) AS active_employees, CAST(payroll AS DOUBLE) AS payroll
FROM d
"""

ACTIVE_PAYROLL_TOTAL_SQL = f"""
WITH c AS ({CLEAN_ROSTER_SQL})
SELECT CAST(count(*) FILTER (WHERE active = 'Si') AS BIGINT) AS active_employees,
       CAST(count(*) AS BIGINT) AS all_employees,
       CAST(coalesce(sum(total_cost) FILTER (WHERE active = 'Si' AND department IS NOT NULL), 0) AS DOUBLE)
         AS total_payroll
FROM c
"""

HR_DEPARTMENTS_SQL = f"""
WITH c AS ({CLEAN_ROSTER_SQL}),
d AS (SELECT DISTINCT department, department_head FROM c)
SELECT CAST(row_number() OVER (ORDER BY department NULLS LAST, department_head NULLS LAST) AS BIGINT)
         AS id_department,
       department AS department_name, department_head
FROM d
"""

HR_BRANCHES_SQL = f"""
WITH c AS ({CLEAN_ROSTER_SQL}),
d AS (SELECT DISTINCT branch FROM c)
SELECT CAST(row_number() OVER (ORDER BY branch NULLS LAST) AS BIGINT) AS id_branch, branch AS branch_name
FROM d
"""

HR_EMPLOYEES_SQL = f"""
WITH c AS ({CLEAN_ROSTER_SQL}),
dd AS (SELECT DISTINCT department, department_head FROM c),
d AS (SELECT row_number() OVER (ORDER BY department NULLS LAST, department_head NULLS LAST) AS id_department,
             department, department_head FROM dd),
bb AS (SELECT DISTINCT branch FROM c),
b AS (SELECT row_number() OVER (ORDER BY branch NULLS LAST) AS id_branch, branch FROM bb)
SELECT c.employee_id, c.employee_name, CAST(d.id_department AS BIGINT) AS id_department,
       CAST(b.id_branch AS BIGINT) AS id_branch, c.hire_date, c.base_salary, c.bonus_rate, c.overtime_hours,
       c.active, c.rating
FROM c
LEFT JOIN d ON c.department IS NOT DISTINCT FROM d.department
           AND c.department_head IS NOT DISTINCT FROM d.department_head
LEFT JOIN b ON c.branch IS NOT DISTINCT FROM b.branch
"""

SALARY_QUARTILE_LABELS_SQL = f"""
WITH c AS ({CLEAN_ROSTER_SQL}),
e AS (SELECT quantile_cont(base_salary, 0.25) AS e1, quantile_cont(base_salary, 0.5) AS e2,
             quantile_cont(base_salary, 0.75) AS e3 FROM c)
SELECT employee_id, department, base_salary,
       CASE WHEN base_salary IS NULL THEN NULL
            WHEN base_salary <= (SELECT e1 FROM e) THEN 'Q1'
            WHEN base_salary <= (SELECT e2 FROM e) THEN 'Q2'
            WHEN base_salary <= (SELECT e3 FROM e) THEN 'Q3'
            ELSE 'Q4' END AS quartile
FROM c
"""

SALARY_QUARTILES_SQL = f"""
WITH l AS ({SALARY_QUARTILE_LABELS_SQL}),
q AS (SELECT * FROM (VALUES (1, 'Q1'), (2, 'Q2'), (3, 'Q3'), (4, 'Q4')) t(position, quartile))
SELECT CAST(q.position AS BIGINT) AS position, q.quartile,
       CAST(count(l.base_salary) AS BIGINT) AS employees,
       min(l.base_salary) AS min_salary, max(l.base_salary) AS max_salary
FROM q LEFT JOIN l ON l.quartile = q.quartile
GROUP BY q.position, q.quartile
"""

DEPARTMENT_QUARTILE_CROSSTAB_SQL = f"""
WITH l AS ({SALARY_QUARTILE_LABELS_SQL})
SELECT department,
       CAST(count(*) FILTER (WHERE quartile = 'Q1') AS BIGINT) AS q1,
       CAST(count(*) FILTER (WHERE quartile = 'Q2') AS BIGINT) AS q2,
       CAST(count(*) FILTER (WHERE quartile = 'Q3') AS BIGINT) AS q3,
       CAST(count(*) FILTER (WHERE quartile = 'Q4') AS BIGINT) AS q4
FROM l WHERE department IS NOT NULL AND quartile IS NOT NULL
GROUP BY department
"""

DUPLICATE_PAYROLL_IMPACT_SQL = f"""
WITH raw AS (
  SELECT *, upper(substr(trim(active, {WHITESPACE_SQL}), 1, 1))
            || lower(substr(trim(active, {WHITESPACE_SQL}), 2)) AS active_norm
  FROM staff_roster),
dep AS (SELECT department, quantile_cont(base_salary, 0.5) AS m FROM raw
        WHERE department IS NOT NULL AND base_salary IS NOT NULL GROUP BY department),
w AS (SELECT CAST(count(*) AS BIGINT) AS rows_before,
             CAST(coalesce(sum(coalesce(r.base_salary, dep.m) * (1 + r.bonus_rate))
                           FILTER (WHERE r.active_norm = 'Si'), 0) AS DOUBLE) AS payroll_with_duplicates
      FROM raw r LEFT JOIN dep ON r.department = dep.department),
t AS ({ACTIVE_PAYROLL_TOTAL_SQL})
SELECT w.rows_before, t.all_employees AS rows_after, w.payroll_with_duplicates,
       t.total_payroll AS payroll_without_duplicates,
       w.payroll_with_duplicates - t.total_payroll AS gap,
       CASE WHEN w.payroll_with_duplicates = 0 THEN NULL
            ELSE (w.payroll_with_duplicates - t.total_payroll) / w.payroll_with_duplicates * 100 END AS gap_pct
FROM w, t
"""

HR_MISSING_VALUES_SQL = f"""
WITH p AS ({PREPARED_ROSTER_SQL})
SELECT employee_id, employee_name, department, base_salary, rating
FROM p WHERE base_salary IS NULL OR rating IS NULL
"""

HR_FLAG_VALUES_SQL = f"""
WITH c AS ({CLEAN_ROSTER_SQL})
SELECT 'raw' AS stage, active AS value_text, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM staff_roster) GROUP BY active
UNION ALL
SELECT 'clean' AS stage, active AS value_text, CAST(count(*) AS BIGINT) AS rows FROM c GROUP BY active
"""

DUPLICATE_ROW_LISTING_SQL = """
WITH g AS (
  SELECT employee_id, employee_name, department, department_head, branch, hire_date, base_salary, bonus_rate,
         overtime_hours, active, rating, count(*) OVER (
           PARTITION BY employee_id, employee_name, department, department_head, branch, hire_date, base_salary,
                        bonus_rate, overtime_hours, active, rating) AS copies
  FROM staff_roster)
SELECT * REPLACE (CAST(copies AS BIGINT) AS copies) FROM g WHERE copies > 1
"""

SALARY_IMPUTATION_AUDIT_SQL = f"""
WITH prep AS ({PREPARED_ROSTER_SQL}),
dep AS (SELECT department, quantile_cont(base_salary, 0.5) AS m FROM prep
        WHERE department IS NOT NULL AND base_salary IS NOT NULL GROUP BY department),
f1 AS (SELECT p.*, dep.m AS dep_median, coalesce(p.base_salary, dep.m) AS filled
       FROM prep p LEFT JOIN dep ON p.department = dep.department)
SELECT employee_id, department,
       coalesce(filled, (SELECT quantile_cont(filled, 0.5) FROM f1)) AS imputed_salary,
       CASE WHEN dep_median IS NOT NULL THEN 'department' ELSE 'overall' END AS source
FROM f1 WHERE base_salary IS NULL
"""

HR_BEFORE_AFTER_SQL = f"""
WITH c AS ({CLEAN_ROSTER_SQL}),
b AS (SELECT count(*) AS n, count(*) FILTER (WHERE base_salary IS NULL) AS ns,
             count(*) FILTER (WHERE rating IS NULL) AS nr, count(DISTINCT active) AS av FROM staff_roster),
bd AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM staff_roster)),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE base_salary IS NULL) AS ns,
             count(*) FILTER (WHERE rating IS NULL) AS nr, count(DISTINCT active) AS av FROM c),
ad AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM c))
SELECT metric, before, after FROM (
  SELECT 1 AS i, 'rows' AS metric, CAST(b.n AS VARCHAR) AS before, CAST(a.n AS VARCHAR) AS after FROM b, a
  UNION ALL SELECT 2, 'duplicates', CAST(b.n - bd.d AS VARCHAR), CAST(a.n - ad.d AS VARCHAR) FROM b, a, bd, ad
  UNION ALL SELECT 3, 'null_salaries', CAST(b.ns AS VARCHAR), CAST(a.ns AS VARCHAR) FROM b, a
  UNION ALL SELECT 4, 'null_ratings', CAST(b.nr AS VARCHAR), CAST(a.nr AS VARCHAR) FROM b, a
  UNION ALL SELECT 5, 'active_values', CAST(b.av AS VARCHAR), CAST(a.av AS VARCHAR) FROM b, a
  UNION ALL SELECT 6, 'hire_date_type', 'string', 'date'
  UNION ALL SELECT 7, 'columns', '11', '14'
) ORDER BY i
"""

TENURE_BY_BRANCH_SQL = f"""
WITH c AS ({CLEAN_ROSTER_SQL}),
b AS (SELECT branch, count(*) AS employees, avg(tenure_years) AS mean_tenure_years
      FROM c WHERE branch IS NOT NULL GROUP BY branch)
SELECT CAST(row_number() OVER (ORDER BY mean_tenure_years DESC NULLS LAST, branch) AS BIGINT) AS position,
       branch, CAST(employees AS BIGINT) AS employees, mean_tenure_years
FROM b
"""

TOP_QUARTILE_DEPARTMENTS_SQL = f"""
WITH l AS ({SALARY_QUARTILE_LABELS_SQL}),
d AS (SELECT department, count(*) AS employees FROM l
      WHERE quartile = 'Q4' AND department IS NOT NULL GROUP BY department)
SELECT CAST(row_number() OVER (ORDER BY employees DESC, department) AS BIGINT) AS position,
       department, CAST(employees AS BIGINT) AS employees
FROM d
"""

PAYROLL_TEXT_SUMMARY_SQL = f"""
WITH p AS ({PAYROLL_BY_DEPARTMENT_SQL}), t AS ({ACTIVE_PAYROLL_TOTAL_SQL})
SELECT CAST(0 AS BIGINT) AS position, CAST(NULL AS VARCHAR) AS department,
       format('{{:,.2f}}', total_payroll) AS payroll_text FROM t
UNION ALL
SELECT position, department, format('{{:,.2f}}', payroll) AS payroll_text FROM p
"""
