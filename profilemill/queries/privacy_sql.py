"""DuckDB SQL equivalents of the queries in :mod:`profilemill.queries.privacy` that do not require AES."""

from profilemill.queries.common_sql import CURRENT_PROFILES, DISTINCT_RECORDS
from profilemill.schemas import PROFILE, leaf_paths

_GROUPINGS = {
    "nat_gender": "nat, gender",
    "nat_gender_year": "nat, gender, year(dob_date)",
    "nat_gender_day": "nat, gender, dob_date::DATE",
    "nat_gender_day_zone": "nat, gender, dob_date::DATE, timezone_offset",
}

REIDENTIFICATION_RISK = " UNION ALL ".join(f"""
    SELECT '{name}' AS attributes, sum(n)::BIGINT AS people, count(*) AS group_count, min(n) AS smallest_group,
        count(*) FILTER (n = 1) AS unique_people, coalesce(sum(n) FILTER (n < 5), 0)::BIGINT AS people_below_5
    FROM (SELECT count(*) AS n FROM {CURRENT_PROFILES} GROUP BY {columns}) HAVING count(*) > 0
    """ for name, columns in _GROUPINGS.items())

ANONYMIZED_RELEASE = f"""
WITH people AS (
    SELECT nat, gender, year(dob_date)::INT AS born, (year(dob_date) // 10 * 10)::INT AS decade FROM {CURRENT_PROFILES}
),
after_0 AS (SELECT * FROM people QUALIFY count(*) OVER (PARTITION BY nat, gender, born) < 10),
after_1 AS (SELECT * FROM after_0 QUALIFY count(*) OVER (PARTITION BY nat, gender, decade) < 10),
after_2 AS (SELECT * FROM after_1 QUALIFY count(*) OVER (PARTITION BY nat, decade) < 10),
after_3 AS (SELECT * FROM after_2 QUALIFY count(*) OVER (PARTITION BY decade) < 10)
SELECT * FROM (
    SELECT 0 AS level, nat, gender, born AS birth_from, count(*) AS people FROM people GROUP BY nat, gender, born
    UNION ALL SELECT 1, nat, gender, decade, count(*) FROM after_0 GROUP BY nat, gender, decade
    UNION ALL SELECT 2, nat, NULL, decade, count(*) FROM after_1 GROUP BY nat, decade
    UNION ALL SELECT 3, NULL, NULL, decade, count(*) FROM after_2 GROUP BY decade
    UNION ALL SELECT 4, NULL, NULL, NULL, count(*) FROM after_3
) WHERE people >= 10
"""

# Personal data register metrics for the archive only. The store metrics require AES.
ARCHIVED_PERSONAL_FIELDS = "UNION ALL".join(f"""
SELECT '{path}' AS field, count(*) AS record_count, min(arrival_ts) AS held_since,
    count(DISTINCT subject) AS people, count(*) - count(subject) AS untraceable
FROM (SELECT *, nullif(lower(trim(email, ' ')), '') AS subject FROM {DISTINCT_RECORDS}) WHERE {path} IS NOT NULL
""" for path in leaf_paths(PROFILE))
