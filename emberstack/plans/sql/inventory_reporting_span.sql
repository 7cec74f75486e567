-- First and last year with a non-zero value per gas and country.
WITH cells AS (
    SELECT * FROM inventory_raw UNPIVOT (v FOR label IN (COLUMNS('^X[0-9]+$')))
),
reported AS (
    SELECT em, country, CAST(substr(label, 2) AS INTEGER) AS year
    FROM cells WHERE v IS NOT NULL AND NOT isnan(v) AND v != 0
)
SELECT em, country, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years
FROM reported GROUP BY ALL
