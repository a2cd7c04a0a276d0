"""DuckDB SQL equivalents of the queries in :mod:`profilemill.queries.producer`."""

_VALIDATED_RESPONSES = """(
    SELECT *, coalesce(status = 200 AND TRY(json_type(body, '$.results')) = 'ARRAY'
        AND TRY(json_type(body, '$.results[0]')) <> 'NULL', false) AS ok
    FROM (SELECT DISTINCT * FROM api_responses)
)"""

SESSION_TOTALS = f"""
WITH judged AS (SELECT *, NOT ok AND coalesce(status, 200) = 200 AS failed FROM {_VALIDATED_RESPONSES}),
counted AS (
    SELECT *, sum(failed::INT) OVER (PARTITION BY session_id ORDER BY requested_at, response_id) - failed::INT AS before
    FROM judged
)
SELECT session_id,
    count(*) FILTER (before < 7 AND ok) AS sent,
    count(*) FILTER (before < 7 AND status <> 200) AS skipped,
    count(*) FILTER (before < 7 AND failed) AS failures,
    count(*) FILTER (before >= 7) AS ignored,
    max(requested_at) FILTER (before = 6 AND failed) AS stopped_at,
    10 * count(*) FILTER (before < 7 AND failed) AS wait_seconds
FROM counted GROUP BY session_id
"""

RETRY_OUTCOMES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at, response_id)::INT AS attempts
    FROM {_VALIDATED_RESPONSES}
)
SELECT request_id, attempts,
    CASE WHEN ok THEN 'ok' WHEN attempts = 7 THEN 'gave_up' ELSE 'no_answer' END AS outcome,
    response_id, status, 10 * (attempts - 1) AS wait_seconds,
    CASE WHEN ok AND TRY(json_type(body, '$.results[0].email')) = 'VARCHAR'
        THEN TRY(body ->> '$.results[0].email') END AS email
FROM numbered WHERE attempts <= 7
WINDOW request AS (PARTITION BY request_id)
QUALIFY attempts = coalesce(min(attempts) FILTER (ok) OVER request, max(attempts) OVER request)
"""
