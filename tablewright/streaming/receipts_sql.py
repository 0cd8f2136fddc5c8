"""Final results of the receipt streams and the latest-line table, as DuckDB SQL over the raw table."""

from tablewright.plans.sales_sql import CLEAN_SALES_SQL, SALES_FACT_SQL

# The incrementally kept fact equals the batch fact, keys included.
STREAM_SALES_FACT_SQL = SALES_FACT_SQL

REVENUE_BY_BRANCH_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL})
SELECT branch, branch_city, CAST(count(*) AS BIGINT) AS lines, CAST(sum(total) AS DOUBLE) AS revenue
FROM c GROUP BY branch, branch_city
"""

LATEST_LINES_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL})
SELECT sale_id, sale_date, customer_name, customer_email, customer_type, branch, branch_city, seller, product,
       category, unit_price, quantity, discount_rate, payment_method, total, line_no
FROM c QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY line_no DESC) = 1
"""
