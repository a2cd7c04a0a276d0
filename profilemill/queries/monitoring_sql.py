"""DuckDB SQL equivalents of the final tables in :mod:`profilemill.queries.monitoring` that do not require AES."""

from profilemill.queries.common_sql import ACCEPTED_MESSAGES, VALIDATED_MESSAGES, domain

SUMMARY_REPORTS = f"""
WITH admitted AS {ACCEPTED_MESSAGES}
SELECT 'nationality' AS report, nat AS item, count(*) AS user_count, avg(age) AS avg_age
FROM admitted WHERE age IS NOT NULL AND nat IS NOT NULL GROUP BY nat
UNION ALL
SELECT 'average_age', 'all', count(age), avg(age) FROM admitted
UNION ALL (
    SELECT 'email_domain', {domain("email")} AS item, count(*) AS n, NULL
    FROM admitted WHERE item IS NOT NULL GROUP BY item ORDER BY n DESC, item LIMIT 10
)
"""

USERS_BY_NATIONALITY_AND_GENDER = f"""
SELECT nat, gender, count(*) AS user_count, avg(age) AS avg_age, max(arrival_ts) AS last_arrival
FROM {VALIDATED_MESSAGES} WHERE reason IS NULL GROUP BY nat, gender
"""

DAILY_INGEST_COUNTS = f"""
SELECT *, (sum(inserted) OVER (ORDER BY day))::BIGINT AS inserted_total FROM (
    SELECT arrival_ts::DATE AS day, count(*) AS received, count(*) FILTER (reason IS NULL) AS inserted,
        count(*) FILTER (reason = 'missing_dob') AS history_only, count(*) FILTER (reason <> 'missing_dob') AS rejected
    FROM {VALIDATED_MESSAGES} GROUP BY day
)
"""

HOURLY_TRAFFIC = """
SELECT date_trunc('hour', event_ts) AS window_start,
    count(*) FILTER (arrival_ts <= date_trunc('hour', event_ts) + INTERVAL 70 MINUTE) AS on_time_count,
    count(*) FILTER (arrival_ts > date_trunc('hour', event_ts) + INTERVAL 70 MINUTE) AS late_count,
    max(epoch_us(arrival_ts) - epoch_us(event_ts)) AS max_delay_us
FROM (SELECT arrival_ts, coalesce(sent_ts, arrival_ts) AS event_ts FROM profile_messages) GROUP BY window_start
"""

TRENDING_DOMAINS = f"""
WITH spread AS (
    SELECT {domain("email")} AS email_domain,
        to_timestamp((epoch_us(arrival_ts) // 21600000000 - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM {ACCEPTED_MESSAGES}
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, email_domain)::INT AS position,
    email_domain, count(*) AS message_count
FROM spread WHERE email_domain IS NOT NULL GROUP BY window_start, email_domain QUALIFY position <= 5
"""

DEDUPLICATED_MESSAGES = """
WITH marked AS (
    SELECT *, value IS NULL OR coalesce(arrival_ts > lag(arrival_ts) OVER copies + INTERVAL 10 MINUTE, true) AS kept
    FROM profile_messages WINDOW copies AS (PARTITION BY value ORDER BY arrival_ts, ingest_id)
),
numbered AS (SELECT *, sum(kept::INT) OVER (PARTITION BY value ORDER BY arrival_ts, ingest_id) AS run FROM marked)
SELECT ingest_id, arrival_ts, count(*) OVER (PARTITION BY value, run) - 1 AS resend_count FROM numbered QUALIFY kept
"""

STORE_LAG = """
SELECT h.email, h.insertion_timestamp, h.ingest_id, count(d.doc_id) AS match_count,
    first(d.doc_id ORDER BY d.insertion_timestamp, d.doc_id) AS doc_id,
    epoch_us(min(d.insertion_timestamp)) - epoch_us(h.insertion_timestamp) AS lag_us, count(d.doc_id) = 0 AS overdue
FROM profile_history h
LEFT JOIN profile_analytics d ON d.ingest_id = h.ingest_id AND d.insertion_timestamp
    BETWEEN h.insertion_timestamp - INTERVAL 1 MINUTE AND h.insertion_timestamp + INTERVAL 10 MINUTE
WHERE h.ingest_id IS NOT NULL AND h.dob_date IS NOT NULL
GROUP BY h.email, h.insertion_timestamp, h.ingest_id
"""
