"""DuckDB SQL equivalents of the queries in :mod:`profilemill.queries.reports` that do not require AES."""

from profilemill.queries.common_sql import CURRENT_PROFILES, DISTINCT_RECORDS, domain

USERS_BY_NATIONALITY = """
SELECT nat, count(*) AS user_count, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, nat) AS position
FROM profile_analytics WHERE nat IS NOT NULL GROUP BY nat
"""

CHART_SERIES = f"""
SELECT 'age_by_gender' AS chart, gender AS label, NULL::TIMESTAMPTZ AS x_time, sum(age)::BIGINT AS y,
    NULL::BIGINT AS position
FROM profile_analytics WHERE gender IS NOT NULL AND age IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'registration', NULL, registration_date, age, NULL
FROM profile_analytics WHERE registration_date IS NOT NULL AND age IS NOT NULL
UNION ALL
SELECT 'nationality', nat, NULL, user_count, position FROM ({USERS_BY_NATIONALITY})
"""

AGE_BY_GENDER = """
SELECT gender, age, count(*) AS user_count, sum(age)::BIGINT AS total_age,
    count(*) / sum(count(*)) OVER (PARTITION BY gender) AS share
FROM profile_analytics GROUP BY gender, age
"""

REGISTRATION_AGE_DENSITY = """
SELECT date_trunc('month', registration_date)::DATE AS registration_month, age, count(*) AS user_count
FROM profile_analytics WHERE registration_date IS NOT NULL AND age IS NOT NULL GROUP BY ALL
"""

_AGE_MEASURES = """count(age) AS user_count, avg(age) AS avg_age, median(age::DOUBLE) AS median_age,
    min(age) AS min_age, max(age) AS max_age"""

AGE_STATISTICS = f"""
SELECT 'all' AS scope, NULL::VARCHAR AS nat, {_AGE_MEASURES} FROM profile_analytics
UNION ALL
SELECT 'nat', nat, {_AGE_MEASURES} FROM profile_analytics WHERE nat IS NOT NULL AND age IS NOT NULL GROUP BY nat
"""

BIRTH_DATE_HIERARCHY = """
WITH born AS (
    SELECT year(dob_date)::INT AS y, month(dob_date)::INT AS m, day(dob_date)::INT AS d
    FROM profile_analytics WHERE dob_date IS NOT NULL
)
SELECT 'year' AS level, y AS birth_year, NULL::INT AS birth_month, NULL::INT AS birth_day, count(*) AS user_count,
    count(*) / sum(count(*)) OVER () AS share_of_parent
FROM born GROUP BY y
UNION ALL
SELECT 'month', y, m, NULL, count(*), count(*) / sum(count(*)) OVER (PARTITION BY y) FROM born GROUP BY y, m
UNION ALL
SELECT 'day', y, m, d, count(*), count(*) / sum(count(*)) OVER (PARTITION BY y, m) FROM born GROUP BY y, m, d
"""

DEMOGRAPHIC_CUBE = """
SELECT grouping(nat) = 0 AS by_nat, grouping(gender) = 0 AS by_gender, grouping(age_band) = 0 AS by_age,
    nat, gender, age_band, count(*) AS user_count, avg(age) AS avg_age
FROM (SELECT *, (floor(age / 10) * 10)::INT AS age_band FROM profile_analytics)
GROUP BY CUBE (nat, gender, age_band) HAVING count(*) > 0
"""

USERS_BY_EMAIL_DOMAIN = f"""
SELECT {domain("email")} AS email_domain, count(*) AS user_count,
    count(DISTINCT lower(trim(email, ' '))) AS email_count
FROM {DISTINCT_RECORDS} WHERE phone IS NOT NULL AND cell IS NOT NULL AND email_domain IS NOT NULL GROUP BY email_domain
"""

PEOPLE_BY_NATIONALITY = f"""
SELECT nat, count(*) AS people, sum(n)::BIGINT AS versions, max(n) AS max_versions,
    avg(2025 - year(dob_date)) AS avg_age
FROM {CURRENT_PROFILES} JOIN (SELECT email, count(*) AS n FROM profile_history GROUP BY email) USING (email)
GROUP BY nat
"""

REGISTRATION_GROWTH = f"""
WITH people AS (
    SELECT nat, date_trunc('month', registration_date::DATE) AS joined
    FROM {CURRENT_PROFILES} WHERE nat IS NOT NULL AND registration_date IS NOT NULL
),
months AS (
    SELECT nat, unnest(generate_series(min(joined), max(joined), INTERVAL 1 MONTH))::DATE AS month
    FROM people GROUP BY nat
)
SELECT nat, month, count(*) FILTER (joined = month) AS new_people, count(*) AS total_people,
    count(*) FILTER (joined > month - INTERVAL 12 MONTH) AS last_12_months
FROM months JOIN people USING (nat) WHERE joined <= month GROUP BY nat, month
"""

DAILY_SUMMARY = """
SELECT insertion_timestamp::DATE AS day, nat, count(*) AS user_count, count(age) AS age_count,
    coalesce(sum(age), 0)::BIGINT AS total_age, avg(age) AS avg_age
FROM profile_analytics GROUP BY ALL
"""
