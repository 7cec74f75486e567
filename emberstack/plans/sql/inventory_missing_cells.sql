-- Missing (null or NaN) and zero year cells per gas and year.
WITH cells AS (
    SELECT * FROM inventory_raw UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^X[0-9]+$')))
)
SELECT em, CAST(substr(label, 2) AS INTEGER) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_missing,
       count(*) FILTER (WHERE v = 0) AS n_zero
FROM cells GROUP BY ALL
