"""DuckDB reference SQL for the queries in :mod:`profilemill.queries.consistency` that do not require AES."""

RECONCILIATION = """
WITH versions AS (SELECT ingest_id, count(*) AS n, count(dob_date) AS due FROM profile_history GROUP BY ingest_id),
documents AS (SELECT ingest_id, count(*) AS n FROM profile_analytics GROUP BY ingest_id)
SELECT ingest_id, coalesce(versions.n, 0) AS history_rows, coalesce(documents.n, 0) AS analytics_docs,
    CASE WHEN documents.n IS NULL THEN 'history_only' WHEN versions.n IS NULL THEN 'analytics_only'
        ELSE 'both' END AS status,
    coalesce(versions.n = 1 AND coalesce(documents.n, 0) = due, false) AS expected
FROM versions FULL JOIN documents USING (ingest_id) WHERE ingest_id IS NOT NULL
"""

DEDUPLICATED_DOCUMENTS = """
SELECT *, CASE WHEN ingest_id IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY ingest_id) - 1 END AS copies_removed
FROM profile_analytics
QUALIFY ingest_id IS NULL OR row_number() OVER (PARTITION BY ingest_id ORDER BY insertion_timestamp, doc_id) = 1
"""

CHANGED_AGES = """
SELECT doc_id, d.age AS old_age, (2024 - year(dob_date))::INT AS age
FROM profile_analytics d WHERE dob_date IS NOT NULL AND d.age IS DISTINCT FROM 2024 - year(dob_date)
"""
