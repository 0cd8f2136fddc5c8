"""Reference SQL (DuckDB dialect) for the bookings answers, used by the tests as a second opinion."""

CLEAN_BOOKINGS_SQL = """
SELECT DISTINCT booking_id,
       CAST(strptime(travel_date, '%Y-%m-%d') AS DATE) AS travel_date,
       CAST(strptime(booking_date, '%Y-%m-%d') AS DATE) AS booking_date,
       ship, company, route, ship_cabins, ship_crew, country, suite, package, channel, lead_days, nights,
       cabins, passengers, occupancy, income, daily_spend, satisfaction
FROM cruise_bookings
"""

BOOKING_SHIPS_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL}),
d AS (SELECT DISTINCT ship, company, route, ship_cabins, ship_crew FROM c)
SELECT CAST(row_number() OVER (ORDER BY ship NULLS LAST, company NULLS LAST, route NULLS LAST,
                                        ship_cabins NULLS LAST, ship_crew NULLS LAST) AS BIGINT) AS id_ship,
       ship AS ship_name, company, route AS route_type, ship_cabins AS total_cabins, ship_crew AS total_crew
FROM d
"""


def _single_dimension_sql(source: str, key: str, name: str) -> str:
    return f"""
WITH c AS ({CLEAN_BOOKINGS_SQL}),
d AS (SELECT DISTINCT {source} FROM c)
SELECT CAST(row_number() OVER (ORDER BY {source} NULLS LAST) AS BIGINT) AS {key}, {source} AS {name}
FROM d
"""


BOOKING_COUNTRIES_SQL = _single_dimension_sql("country", "id_country", "guest_country")
BOOKING_SUITES_SQL = _single_dimension_sql("suite", "id_suite", "suite_type")
BOOKING_PACKAGES_SQL = _single_dimension_sql("package", "id_package", "package")
BOOKING_SOURCES_SQL = _single_dimension_sql("channel", "id_booking_source", "booking_source")

BOOKINGS_FACT_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL}),
s AS ({BOOKING_SHIPS_SQL}), co AS ({BOOKING_COUNTRIES_SQL}), su AS ({BOOKING_SUITES_SQL}),
p AS ({BOOKING_PACKAGES_SQL}), b AS ({BOOKING_SOURCES_SQL})
SELECT c.booking_id, c.travel_date, c.booking_date, s.id_ship, co.id_country, su.id_suite, p.id_package,
       b.id_booking_source, c.lead_days, c.nights, c.cabins, c.passengers, c.occupancy, c.income,
       c.daily_spend, c.satisfaction
FROM c
LEFT JOIN s ON c.ship IS NOT DISTINCT FROM s.ship_name AND c.company IS NOT DISTINCT FROM s.company
           AND c.route IS NOT DISTINCT FROM s.route_type AND c.ship_cabins IS NOT DISTINCT FROM s.total_cabins
           AND c.ship_crew IS NOT DISTINCT FROM s.total_crew
LEFT JOIN co ON c.country IS NOT DISTINCT FROM co.guest_country
LEFT JOIN su ON c.suite IS NOT DISTINCT FROM su.suite_type
LEFT JOIN p ON c.package IS NOT DISTINCT FROM p.package
LEFT JOIN b ON c.channel IS NOT DISTINCT FROM b.booking_source
"""

INCOME_BY_SHIP_MONTH_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL})
SELECT ship AS ship_name, CAST(date_trunc('month', travel_date) AS DATE) AS travel_month,
       CAST(count(*) AS BIGINT) AS bookings, CAST(coalesce(sum(passengers), 0) AS BIGINT) AS passengers,
       CAST(coalesce(sum(income), 0) AS DOUBLE) AS income
FROM c GROUP BY ALL
"""

COUNTRY_BOOKING_SHARE_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL})
SELECT country AS guest_country, CAST(count(*) AS BIGINT) AS bookings,
       count(*) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY country
"""

SATISFACTION_BY_SUITE_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL}),
s AS (SELECT suite AS suite_type, count(*) AS bookings, count(satisfaction) AS rated,
             avg(satisfaction) AS mean_satisfaction FROM c GROUP BY suite)
SELECT CAST(row_number() OVER (ORDER BY mean_satisfaction DESC NULLS LAST, suite_type NULLS LAST) AS BIGINT)
         AS position, suite_type, CAST(bookings AS BIGINT) AS bookings, CAST(rated AS BIGINT) AS rated,
       mean_satisfaction
FROM s
"""

TOP_COUNTRIES_BY_INCOME_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL}),
s AS (SELECT country AS guest_country, coalesce(sum(income), 0) AS income
      FROM c GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY income DESC, guest_country NULLS LAST) AS BIGINT) AS position,
       guest_country, CAST(income AS DOUBLE) AS income
FROM s ORDER BY income DESC, guest_country NULLS LAST LIMIT 10
"""

OCCUPANCY_RANGE_BY_ROUTE_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL})
SELECT route AS route_type, min(occupancy) AS min_occupancy, max(occupancy) AS max_occupancy,
       CAST(count(occupancy) AS BIGINT) AS counted
FROM c WHERE route IS NOT NULL GROUP BY route
"""

LEAD_TIME_QUARTILES_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL}),
e AS (SELECT quantile_cont(lead_days, 0.25) AS e1, quantile_cont(lead_days, 0.5) AS e2,
             quantile_cont(lead_days, 0.75) AS e3 FROM c),
l AS (SELECT lead_days, CASE WHEN lead_days IS NULL THEN NULL
                             WHEN lead_days <= (SELECT e1 FROM e) THEN 'Q1'
                             WHEN lead_days <= (SELECT e2 FROM e) THEN 'Q2'
                             WHEN lead_days <= (SELECT e3 FROM e) THEN 'Q3' ELSE 'Q4' END AS quartile FROM c),
q AS (SELECT * FROM (VALUES (1, 'Q1'), (2, 'Q2'), (3, 'Q3'), (4, 'Q4')) t(position, quartile))
SELECT CAST(q.position AS BIGINT) AS position, q.quartile, CAST(count(l.lead_days) AS BIGINT) AS bookings,
       min(l.lead_days) AS min_lead_days, max(l.lead_days) AS max_lead_days
FROM q LEFT JOIN l ON l.quartile = q.quartile GROUP BY q.position, q.quartile
"""

CHANNEL_PACKAGE_CROSSTAB_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL}),
ch AS (SELECT DISTINCT channel FROM c WHERE channel IS NOT NULL),
pk AS (SELECT DISTINCT package FROM c WHERE package IS NOT NULL),
n AS (SELECT channel, package, count(*) AS bookings FROM c GROUP BY ALL)
SELECT ch.channel, pk.package, CAST(coalesce(n.bookings, 0) AS BIGINT) AS bookings
FROM ch CROSS JOIN pk LEFT JOIN n ON n.channel = ch.channel AND n.package = pk.package
"""

SPEND_SATISFACTION_CORRELATION_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL}),
r AS (SELECT count(*) FILTER (WHERE daily_spend IS NOT NULL AND satisfaction IS NOT NULL) AS used,
             count(*) AS n, corr(satisfaction, daily_spend) AS r FROM c)
SELECT CAST(used AS BIGINT) AS rows_used, CAST(n - used AS BIGINT) AS rows_ignored, r,
       CASE WHEN r IS NULL THEN NULL WHEN abs(r) < 0.3 THEN 'weak' WHEN abs(r) < 0.7 THEN 'moderate'
            ELSE 'strong' END AS strength,
       CASE WHEN r IS NULL THEN NULL WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM r
"""

SHIP_MEDIAN_DAILY_SPEND_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL})
SELECT ship, CAST(count(*) AS BIGINT) AS bookings, quantile_cont(daily_spend, 0.5) AS median_daily_spend
FROM c WHERE ship IS NOT NULL GROUP BY ship
"""

DUPLICATE_INCOME_IMPACT_SQL = f"""
WITH c AS ({CLEAN_BOOKINGS_SQL}),
b AS (SELECT count(*) AS rows_before, coalesce(sum(income), 0) AS w FROM cruise_bookings),
a AS (SELECT count(*) AS rows_after, coalesce(sum(income), 0) AS wo FROM c)
SELECT CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(w AS DOUBLE) AS income_with_duplicates, CAST(wo AS DOUBLE) AS income_without_duplicates,
       w - wo AS gap, CASE WHEN w = 0 THEN NULL ELSE (w - wo) / w * 100 END AS gap_pct
FROM b, a
"""
