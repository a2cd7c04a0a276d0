"""DuckDB SQL equivalents of the queries in :mod:`profilemill.queries.steps` that do not require AES or nested JSON."""

from profilemill.queries.common_sql import (
    ACCEPTED_MESSAGES,
    VALIDATED_MESSAGES,
    domain,
    parse_api_date_sql,
)
from profilemill.queries.quality_sql import AGE_VALIDATION_RESULTS
from profilemill.queries.reports_sql import USERS_BY_EMAIL_DOMAIN, USERS_BY_NATIONALITY

_DOB_DATE = parse_api_date_sql("dob.date")
_NAME = "concat_ws(' ', r.name.first, r.name.last)"
_ADDRESS = """concat_ws(', ', r.location.street.number, r.location.street.name, r.location.city, r.location.state,
    r.location.country, r.location.postcode)"""
_DATES = f"{_DOB_DATE} AS dob_date, {parse_api_date_sql('registered.date')} AS registration_date"
_DATE_PARTS = ", ".join(
    f"{part}({_DOB_DATE})::VARCHAR AS dob_{name}"
    for name, part in {
        "year": "year",
        "month": "month",
        "day": "day",
        "hours": "hour",
        "minutes": "minute",
    }.items()
)

OK_RESPONSES = "SELECT * FROM api_responses WHERE status = 200"

MESSAGES = "SELECT * FROM profile_messages"

MESSAGE_TEXTS = "SELECT ingest_id, TRY(decode(value)) AS text FROM profile_messages"

ACCEPTED_CONTACTS = """
SELECT ingest_id, email, phone, cell FROM raw_profiles
WHERE email IS NOT NULL AND phone IS NOT NULL AND cell IS NOT NULL
"""

STREET_NUMBERS = "SELECT ingest_id, r.location.street.number::VARCHAR AS street_number FROM raw_profiles r"

FULL_NAMES = f"SELECT ingest_id, {_NAME} AS complete_name FROM raw_profiles r"

FULL_ADDRESSES = f"SELECT ingest_id, {_ADDRESS} AS complete_address FROM raw_profiles r"

EMAIL_DOMAINS = f"SELECT ingest_id, {domain('email')} AS email_domain FROM raw_profiles"

PARSED_DATES = f"SELECT ingest_id, {_DATES} FROM raw_profiles"

BIRTH_DATE_PARTS = f"SELECT ingest_id, {_DATE_PARTS} FROM raw_profiles"

CALENDAR_AGES = f"SELECT ingest_id, (year(arrival_ts) - year({_DOB_DATE}))::INT AS age FROM raw_profiles"

AGE_MATCHES = f"""
SELECT ingest_id, exact_age, exact_age = stated_age AS age_matches
FROM raw_profiles JOIN ({AGE_VALIDATION_RESULTS}) USING (ingest_id)
"""

INSERTION_TIMES = "SELECT ingest_id, date_trunc('millisecond', arrival_ts) AS insertion_timestamp FROM profile_messages"

PLAINTEXT_HISTORY_ROWS = f"""
SELECT email, date_trunc('millisecond', arrival_ts) AS insertion_timestamp, ingest_id, gender,
    {_NAME} AS complete_name, {_ADDRESS} AS complete_address, r.location.timezone.offset AS timezone_offset,
    r.location.timezone.description AS timezone_description, {_DATES}, {_DATE_PARTS}, phone, cell,
    r.id.name AS id_name, r.id.value AS id_value, r.picture.thumbnail AS picture_thumbnail, nat
FROM raw_profiles r
"""

ANALYTICS_ELIGIBLE_ROWS = "SELECT * FROM profile_history WHERE dob_date IS NOT NULL"

STORE_ROW_COUNTS = """
SELECT 'profile_history' AS name, count(*) AS row_count FROM profile_history
UNION ALL SELECT 'profile_analytics', count(*) FROM profile_analytics
UNION ALL SELECT 'rejects', 0
"""

MESSAGE_RECONCILIATION = f"""
WITH winners AS (
    SELECT max(ingest_id) AS ingest_id FROM {ACCEPTED_MESSAGES} GROUP BY email, date_trunc('millisecond', arrival_ts)
)
SELECT ingest_id, (ingest_id IN (SELECT ingest_id FROM winners))::BIGINT AS history_rows,
    (reason IS NULL)::BIGINT AS analytics_rows, (reason IS NOT NULL)::BIGINT AS reject_rows
FROM {VALIDATED_MESSAGES}
"""

INGEST_COUNTS = f"""
SELECT count(*) AS received, count(*) FILTER (reason IS NULL) AS inserted,
    count(*) FILTER (reason = 'missing_dob') AS history_only, count(*) FILTER (reason <> 'missing_dob') AS rejected
FROM {VALIDATED_MESSAGES}
"""

JANUARY_TO_AUGUST_ROWS = """
SELECT * FROM profile_history WHERE insertion_timestamp >= '2024-01-01' AND insertion_timestamp < '2024-09-01'
"""

DOCUMENTS = "SELECT * FROM profile_analytics"

DOCUMENT_DATES = "SELECT doc_id, dob_date, registration_date FROM profile_analytics"

REGISTRATION_POINTS = """
SELECT registration_date, age FROM profile_analytics WHERE registration_date IS NOT NULL AND age IS NOT NULL
"""

AVERAGE_AGE = "SELECT avg(age) AS avg_age FROM profile_analytics"

NATIONALITY_BARS = f"""
SELECT nat, user_count, total_age, share, position FROM ({USERS_BY_NATIONALITY})
JOIN (SELECT nat, sum(age)::BIGINT AS total_age FROM profile_analytics GROUP BY nat) USING (nat)
"""

COMBINED_SUMMARIES = f"""
SELECT 'nationality' AS report, nat AS item, user_count, NULL::DOUBLE AS avg_age FROM ({USERS_BY_NATIONALITY})
UNION ALL SELECT 'average_age', NULL, NULL, avg_age FROM ({AVERAGE_AGE})
UNION ALL (
    SELECT 'email_domain', email_domain, user_count, NULL FROM ({USERS_BY_EMAIL_DOMAIN})
    ORDER BY user_count DESC, email_domain LIMIT 10
)
"""
