"""Final results of the booking streams once the whole table has arrived, as DuckDB SQL over the raw table."""

from tablewright.plans.bookings_sql import CLEAN_BOOKINGS_SQL

# The stream's cleaned rows equal the batch cleaning.
STREAM_CLEAN_BOOKINGS_SQL = CLEAN_BOOKINGS_SQL

INCOME_BY_SHIP_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL})
SELECT ship, CAST(count(*) AS BIGINT) AS bookings, CAST(sum(income) AS DOUBLE) AS income
FROM c GROUP BY ship
"""

MONTHLY_INCOME_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL})
SELECT CAST(date_trunc('month', booking_date) AS DATE) AS booking_month, CAST(count(*) AS BIGINT) AS bookings,
       CAST(sum(passengers) AS BIGINT) AS passengers, CAST(sum(income) AS DOUBLE) AS income
FROM c GROUP BY 1
"""
