"""Reference SQL (DuckDB dialect) for the store receipts answers, used by the tests as a second opinion."""

from tablewright.plans.hr_sql import WHITESPACE_SQL

# Title case of stripped branch text: every run of letters capitalized.
TIDY_BRANCH_SQL = (
    r"array_to_string(list_transform(regexp_extract_all(trim(branch, " + WHITESPACE_SQL + r"), '(\p{L}+|\P{L}+)'), "
    r"lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
)

CLEAN_SALES_SQL = f"""
WITH d AS (
  SELECT sale_id, sale_date, customer_name, customer_email, customer_type, branch, branch_city, seller, product,
         category, unit_price, quantity, discount_rate, payment_method, min(line_no) AS line_no
  FROM store_receipts GROUP BY ALL)
SELECT sale_id,
       CAST(coalesce(try_strptime(sale_date, '%Y-%m-%d'), try_strptime(sale_date, '%m/%d/%Y'),
                     try_strptime(sale_date, '%d/%m/%Y')) AS DATE) AS sale_date,
       customer_name, customer_email, customer_type,
       CASE WHEN branch IS NULL THEN NULL ELSE {TIDY_BRANCH_SQL} END AS branch,
       branch_city, seller, product, category, unit_price, quantity, discount_rate,
       upper(substr(payment_method, 1, 1)) || lower(substr(payment_method, 2)) AS payment_method,
       quantity * unit_price * (1 - discount_rate) AS total, line_no
FROM d
"""


def _first_seen_sql(key: str, attrs: str) -> str:
    return f"""
WITH c AS ({CLEAN_SALES_SQL}),
f AS (SELECT {attrs}, min(line_no) AS first_line FROM c GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY first_line) AS BIGINT) AS {key}, {attrs} FROM f
"""


SALES_CUSTOMERS_DIM_SQL = _first_seen_sql("id_customer", "customer_name, customer_email, customer_type")
SALES_BRANCHES_DIM_SQL = _first_seen_sql("id_branch", "branch, branch_city")
SALES_PRODUCTS_DIM_SQL = _first_seen_sql("id_product", "product, category")

SALES_FACT_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL}),
cu AS ({SALES_CUSTOMERS_DIM_SQL}), b AS ({SALES_BRANCHES_DIM_SQL}), p AS ({SALES_PRODUCTS_DIM_SQL})
SELECT c.sale_id, c.sale_date, cu.id_customer, b.id_branch, c.seller, p.id_product, c.unit_price, c.quantity,
       c.discount_rate, c.payment_method, c.total
FROM c
LEFT JOIN cu ON c.customer_name IS NOT DISTINCT FROM cu.customer_name
            AND c.customer_email IS NOT DISTINCT FROM cu.customer_email
            AND c.customer_type IS NOT DISTINCT FROM cu.customer_type
LEFT JOIN b ON c.branch IS NOT DISTINCT FROM b.branch AND c.branch_city IS NOT DISTINCT FROM b.branch_city
LEFT JOIN p ON c.product IS NOT DISTINCT FROM p.product AND c.category IS NOT DISTINCT FROM p.category
"""

# One row per customer: equal emails, or no email and one candidate, or no email and an equal name and type.
UNITED_CUSTOMERS_SQL = f"""
WITH d AS (
  SELECT id_customer, customer_name AS n, customer_type AS t, nullif(lower(trim(customer_email, {WHITESPACE_SQL})), '') AS e
  FROM ({SALES_CUSTOMERS_DIM_SQL})),
known AS (SELECT n, t, min(e) AS e FROM d WHERE e IS NOT NULL GROUP BY n, t HAVING count(DISTINCT e) = 1),
m AS (SELECT d.id_customer, d.n, d.t, coalesce(d.e, k.e) AS e
      FROM d LEFT JOIN known k ON d.e IS NULL AND d.n IS NOT DISTINCT FROM k.n AND d.t IS NOT DISTINCT FROM k.t),
g AS (SELECT *, min(id_customer) OVER (PARTITION BY e, CASE WHEN e IS NULL THEN n END, CASE WHEN e IS NULL THEN t END) AS id FROM m),
s AS (SELECT id_customer, count(*) AS lines, sum(total) AS revenue FROM ({SALES_FACT_SQL}) GROUP BY 1)
SELECT g.id AS id_customer, any_value(d.n) AS customer_name, min(g.e) AS customer_email, any_value(d.t) AS customer_type,
       count(*) AS merged_rows, CAST(sum(s.lines) AS BIGINT) AS lines, coalesce(sum(s.revenue), 0) AS revenue
FROM g LEFT JOIN s USING (id_customer) JOIN d ON d.id_customer = g.id GROUP BY g.id
"""

TOP_BRANCHES_BY_REVENUE_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL}),
g AS (SELECT branch, branch_city, coalesce(sum(total), 0) AS revenue FROM c GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, branch NULLS LAST, branch_city NULLS LAST) AS BIGINT)
         AS position, branch, branch_city, CAST(revenue AS DOUBLE) AS revenue
FROM g ORDER BY revenue DESC, branch NULLS LAST, branch_city NULLS LAST LIMIT 3
"""

BRANCH_NAME_VARIANTS_SQL = f"""
WITH r AS (SELECT branch AS raw_branch, count(*) AS lines FROM store_receipts GROUP BY branch),
c AS (SELECT raw_branch, CASE WHEN raw_branch IS NULL THEN NULL ELSE
        {TIDY_BRANCH_SQL.replace("trim(branch,", "trim(raw_branch,")} END AS clean_branch, lines FROM r)
SELECT raw_branch, clean_branch, CAST(lines AS BIGINT) AS lines,
       CAST(count(*) OVER (PARTITION BY clean_branch) AS BIGINT) AS variants
FROM c
"""

RECEIPTS_FIRST_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS position, *
FROM store_receipts ORDER BY line_no LIMIT 10
"""

# A date with two readings takes the one nearer to the last line before it that has one reading.
DATED_LINES_SQL = f"""
WITH t AS (
  SELECT c.*, r.sale_date AS typed_date,
         CASE WHEN regexp_full_match(r.sale_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
               AND try_cast(split_part(r.sale_date, '/', 1) AS INT) <= 12 AND try_cast(split_part(r.sale_date, '/', 2) AS INT) <= 12
               AND try_cast(split_part(r.sale_date, '/', 1) AS INT) <> try_cast(split_part(r.sale_date, '/', 2) AS INT)
              THEN CAST(strptime(r.sale_date, '%d/%m/%Y') AS DATE) END AS other
  FROM ({CLEAN_SALES_SQL}) c JOIN (SELECT DISTINCT line_no, sale_id, sale_date FROM store_receipts) r
    ON c.line_no = r.line_no AND c.sale_id IS NOT DISTINCT FROM r.sale_id),
k AS (SELECT *, CASE WHEN other IS NULL THEN sale_date END AS sure FROM t),
n AS (SELECT *, coalesce(last_value(sure IGNORE NULLS) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING),
                         first_value(sure IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS near
      FROM k)
SELECT line_no, sale_id, typed_date, sale_date AS read_date,
       CASE WHEN abs(other - near) < abs(sale_date - near) THEN other ELSE sale_date END AS sale_date
FROM n
"""

MONTHLY_SALES_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL}), d AS ({DATED_LINES_SQL}),
l AS (SELECT c.* EXCLUDE (sale_date), CAST(date_trunc('month', d.sale_date) AS DATE) AS sale_month
      FROM c JOIN d USING (line_no) QUALIFY row_number() OVER (PARTITION BY c.sale_id ORDER BY line_no DESC) = 1),
g AS (
  SELECT 'total' AS level, sale_month, NULL AS branch, NULL AS branch_city, NULL AS category, count(*) AS lines, coalesce(sum(total), 0) AS revenue
  FROM l GROUP BY sale_month
  UNION ALL SELECT 'branch', sale_month, branch, branch_city, NULL, count(*), coalesce(sum(total), 0) FROM l GROUP BY ALL
  UNION ALL SELECT 'category', sale_month, branch, branch_city, category, count(*), coalesce(sum(total), 0) FROM l GROUP BY ALL)
SELECT g.*, b.revenue AS revenue_year_before
FROM g LEFT JOIN g b ON g.level = b.level AND g.sale_month = b.sale_month + INTERVAL 12 MONTH AND g.branch IS NOT DISTINCT FROM b.branch
  AND g.branch_city IS NOT DISTINCT FROM b.branch_city AND g.category IS NOT DISTINCT FROM b.category
"""
