-- Every inventory row and year column as one long row; NaN becomes NULL.
WITH cells AS (
    SELECT * FROM inventory_raw UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^X[0-9]+$')))
)
SELECT em, country, sector, units, CAST(substr(label, 2) AS INTEGER) AS year,
       CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM cells
