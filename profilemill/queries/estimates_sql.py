"""DuckDB SQL equivalent of the only exact query in :mod:`profilemill.queries.estimates`."""

REGISTRATION_AGE_TREND = """
WITH points AS (
    SELECT gender, (registration_date::DATE - DATE '2000-01-01') / 365.25::DOUBLE AS x, age AS y
    FROM profile_analytics WHERE gender IS NOT NULL AND registration_date IS NOT NULL AND age IS NOT NULL
)
SELECT gender, count(*) AS user_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM points GROUP BY gender
"""
