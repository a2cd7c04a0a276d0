"""DuckDB SQL equivalents of the queries in :mod:`profilemill.queries.history`, using their default parameters."""

from profilemill.operators.history import CONTENT_COLUMNS, PRIMARY_CONTENT_COLUMNS

# The most frequent email, encrypted with the sample key. Hardcoded because DuckDB has no AES functions.
_MOST_FREQUENT_EMAIL = (
    "0fe8dff648e96e44b29075a59ea8e84590d32172f09459fff5f38681043d7cb4"
)

VERSIONS_BY_EMAIL = (
    f"SELECT * FROM profile_history WHERE email = unhex('{_MOST_FREQUENT_EMAIL}')"
)

MARCH_HISTORY_ROWS = """
SELECT * FROM profile_history WHERE insertion_timestamp >= '2024-03-01' AND insertion_timestamp < '2024-04-01'
"""

LATEST_VERSIONS = """
SELECT *, row_number() OVER (PARTITION BY email ORDER BY insertion_timestamp DESC)::INT AS version_no
FROM profile_history QUALIFY version_no <= 3
"""

NUMBERED_VERSIONS = """
SELECT email, insertion_timestamp, ingest_id,
    row_number() OVER (PARTITION BY email ORDER BY insertion_timestamp DESC) AS version_no,
    count(*) OVER (PARTITION BY email) AS version_count
FROM profile_history
"""

PROFILES_AS_OF = """
SELECT *, lead(insertion_timestamp) OVER (PARTITION BY email ORDER BY insertion_timestamp) AS superseded_at
FROM profile_history
QUALIFY insertion_timestamp <= '2024-01-01' AND coalesce(superseded_at > '2024-01-01', true)
"""

_CHANGED = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER versions" for name in CONTENT_COLUMNS
)

VALIDITY_PERIODS = f"""
WITH marked AS (
    SELECT *, row_number() OVER versions = 1 OR {_CHANGED} AS starts
    FROM profile_history WINDOW versions AS (PARTITION BY email ORDER BY insertion_timestamp)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY email ORDER BY insertion_timestamp) AS period FROM marked),
sized AS (SELECT *, count(*) OVER (PARTITION BY email, period) AS version_count FROM numbered)
SELECT email, insertion_timestamp AS valid_from,
    lead(insertion_timestamp) OVER (PARTITION BY email ORDER BY insertion_timestamp) AS valid_to,
    valid_to IS NULL AS is_current, version_count, ingest_id, nat, complete_address, cell
FROM sized WHERE starts
"""

FIELD_CHANGES = " UNION ALL ".join(f"""
    SELECT email, insertion_timestamp, '{name}' AS field, previous_timestamp,
        CASE WHEN before IS NULL THEN 'set' WHEN after IS NULL THEN 'cleared' ELSE 'changed' END AS change
    FROM (
        SELECT email, insertion_timestamp, {name} AS after, lag({name}) OVER versions AS before,
            lag(insertion_timestamp) OVER versions AS previous_timestamp
        FROM profile_history WINDOW versions AS (PARTITION BY email ORDER BY insertion_timestamp)
    )
    WHERE previous_timestamp IS NOT NULL AND before IS DISTINCT FROM after
    """ for name in PRIMARY_CONTENT_COLUMNS)

RETAINED_VERSIONS = """
SELECT *, insertion_timestamp < '2024-01-01' AS expired FROM profile_history
QUALIFY NOT expired OR insertion_timestamp = max(insertion_timestamp) OVER (PARTITION BY email)
"""
