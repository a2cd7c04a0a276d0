"""DuckDB SQL equivalents of the queries in :mod:`profilemill.queries.quality`."""

from profilemill.queries.common_sql import DISTINCT_RECORDS, parse_api_date_sql
from profilemill.schemas import PROFILE, leaf_paths

AGE_VALIDATION_RESULTS = f"""
WITH days AS (
    SELECT ingest_id, dob.age AS stated_age, ({parse_api_date_sql("dob.date")})::DATE AS born, arrival_ts::DATE AS today
    FROM {DISTINCT_RECORDS}
),
ages AS (
    SELECT *, (year(today) - year(born))::INT AS calendar_age,
        CASE WHEN born <= today
            THEN (year(today) - year(born) - (strftime(today, '%m%d') < strftime(born, '%m%d'))::INT)::INT
        END AS exact_age
    FROM days
)
SELECT ingest_id, stated_age, exact_age, calendar_age,
    CASE WHEN born IS NULL THEN 'no_birth_date' WHEN born > today THEN 'future_birth'
        WHEN stated_age IS NULL THEN 'no_stated_age' WHEN stated_age = exact_age THEN 'match'
        ELSE 'mismatch' END AS verdict
FROM ages
"""

FIELD_COMPLETENESS = " UNION ALL ".join(f"""
    SELECT '{path}' AS field, count(*) AS record_count, count(*) - count(value) AS null_count,
        count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
        max(length(value))::INT AS max_length
    FROM (SELECT r.{path}::VARCHAR AS value FROM {DISTINCT_RECORDS} r)
    """ for path in leaf_paths(PROFILE))

OFFSET_AUDIT = """
WITH steps AS (
    SELECT *, coalesce(topic_offset - lag(topic_offset) OVER log - 1, 0) AS gap,
        max(sent_ts) OVER (log RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_sent
    FROM profile_messages WINDOW log AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
SELECT topic_partition, count(*) AS message_count, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count, sum(greatest(gap, 0))::BIGINT AS missing_offsets, max(gap) AS longest_gap,
    count(*) FILTER (sent_ts < latest_sent) AS out_of_order
FROM steps GROUP BY topic_partition
"""
