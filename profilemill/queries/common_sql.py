"""Shared DuckDB SQL fragments. They assume that the session time zone is UTC."""


def parse_api_date_sql(date_expr: str) -> str:
    """Return SQL that parses ``date_expr`` as a timestamp in the API's format, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,3}Z"
    return f"CASE WHEN regexp_full_match({date_expr}, '{pattern}') THEN TRY_CAST({date_expr} AS TIMESTAMPTZ) END"


def domain(email_expr: str) -> str:
    """Return SQL that extracts the domain from ``email_expr``, yielding null if there is none."""
    return f"nullif(regexp_extract(lower(trim({email_expr}, ' ')), '@([^@]*)$', 1), '')"


DISTINCT_RECORDS = "(SELECT DISTINCT ON (ingest_id) * FROM raw_profiles)"

CURRENT_PROFILES = """(
    SELECT * FROM profile_history
    QUALIFY insertion_timestamp = max(insertion_timestamp) OVER (PARTITION BY email)
)"""

# Valid only for JSON without trailing commas (DuckDB accepts them) or duplicate keys (DuckDB uses the first).
VALIDATED_MESSAGES = f"""(
    WITH decoded AS (SELECT *, TRY(decode(value)) AS text FROM profile_messages),
    objects AS (SELECT *, CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text END AS profile FROM decoded),
    fields AS (
        SELECT *, profile ->> '$.email' AS email, profile ->> '$.phone' AS phone, profile ->> '$.cell' AS cell,
            profile ->> '$.nat' AS nat, profile ->> '$.gender' AS gender,
            {parse_api_date_sql("(profile ->> '$.dob.date')")} AS born
        FROM objects
    )
    SELECT *, year(arrival_ts) - year(born) AS age,
        CASE WHEN text IS NULL THEN 'bad_payload'
            WHEN profile IS NULL THEN 'bad_json'
            WHEN email IS NULL OR phone IS NULL OR cell IS NULL THEN 'missing_contact'
            WHEN born IS NULL THEN 'missing_dob' END AS reason
    FROM fields
)"""

ACCEPTED_MESSAGES = f"(SELECT * FROM {VALIDATED_MESSAGES} WHERE reason IS NULL OR reason = 'missing_dob')"
