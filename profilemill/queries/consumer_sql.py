"""DuckDB SQL equivalents of the queries in :mod:`profilemill.queries.consumer` that do not require AES."""

from profilemill.queries.common_sql import ACCEPTED_MESSAGES, VALIDATED_MESSAGES

REJECTS = f"""
SELECT ingest_id, topic_partition, topic_offset,
    CASE WHEN reason = 'missing_dob' THEN 'analytics' ELSE 'history' END AS stage, reason
FROM {VALIDATED_MESSAGES} WHERE reason IS NOT NULL
"""

ERASURE_DECISIONS = f"""
SELECT m.ingest_id, count(t.ticket_id) > 0 AS blocked,
    first(t.ticket_id ORDER BY t.received_at, t.ticket_id) AS ticket_id
FROM {ACCEPTED_MESSAGES} m
LEFT JOIN subject_requests t ON t.kind = 'erase' AND t.received_at <= m.arrival_ts
    AND nullif(lower(trim(t.email, ' ')), '') = lower(trim(m.email, ' '))
GROUP BY m.ingest_id
"""

# All redrive output columns except the encrypted name.
MESSAGES_AFTER_REDRIVE = rf"""
WITH written AS (SELECT *, profile ->> '$.dob.date' AS date FROM {VALIDATED_MESSAGES}),
retried AS (
    SELECT *, coalesce(reason, 'missing_dob') = 'missing_dob' AS admitted,
        date_trunc('millisecond', arrival_ts) AS inserted,
        CASE WHEN NOT admitted THEN NULL
            WHEN regexp_full_match(date, '\d{{4}}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,9}})?Z)?')
                THEN date_trunc('millisecond', TRY_CAST(date AS TIMESTAMPTZ))
            WHEN regexp_full_match(date, '\d\d/\d\d/\d{{4}}') THEN try_strptime(date, '%d/%m/%Y') END AS birth,
        admitted AND ingest_id = max(ingest_id) OVER (PARTITION BY admitted, email, inserted) AS in_history
    FROM written
)
SELECT ingest_id,
    CASE WHEN reason IS NULL THEN 'stored' WHEN birth IS NOT NULL THEN 'recovered' ELSE reason END AS outcome,
    in_history::BIGINT AS history_rows, (birth IS NOT NULL)::BIGINT AS analytics_rows,
    CASE WHEN in_history THEN birth END AS dob_date,
    year(dob_date)::VARCHAR AS dob_year, month(dob_date)::VARCHAR AS dob_month, day(dob_date)::VARCHAR AS dob_day,
    hour(dob_date)::VARCHAR AS dob_hours, minute(dob_date)::VARCHAR AS dob_minutes,
    (year(arrival_ts) - year(birth))::INT AS age, CASE WHEN birth IS NOT NULL THEN inserted END AS insertion_timestamp
FROM retried
"""

ROWS_IN_DATABASES = f"""
WITH erasures AS (
    SELECT nullif(lower(trim(email, ' ')), '') AS subject, min(received_at) AS asked
    FROM subject_requests WHERE kind = 'erase' GROUP BY ALL
),
allowed AS (
    SELECT ingest_id, date_trunc('millisecond', arrival_ts) AS insertion_timestamp, nat, born AS dob_date,
        age::INT AS age, reason, email
    FROM {VALIDATED_MESSAGES} LEFT JOIN erasures ON subject = lower(trim(email, ' '))
    WHERE reason <> 'missing_dob' OR NOT coalesce(asked <= arrival_ts, false)
)
SELECT 'history' AS store, ingest_id, insertion_timestamp, nat, dob_date, NULL::INT AS age, NULL::VARCHAR AS reason
FROM allowed WHERE allowed.reason IS NULL OR allowed.reason = 'missing_dob'
QUALIFY ingest_id = max(ingest_id) OVER (PARTITION BY email, insertion_timestamp)
UNION ALL
SELECT 'analytics', ingest_id, insertion_timestamp, nat, dob_date, age, NULL FROM allowed WHERE reason IS NULL
UNION ALL
SELECT 'rejects', ingest_id, NULL, NULL, NULL, NULL, reason FROM allowed WHERE reason IS NOT NULL
"""
