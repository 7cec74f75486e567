-- Per country: rows, longest row, and whether every row lies on the target grid.
WITH lats AS (SELECT DISTINCT row_idx FROM grid_template WHERE dataset = 'lat'),
lon_len AS (SELECT max(len("values")) AS n FROM grid_template WHERE dataset = 'lon'),
per_country AS (
    SELECT dataset AS country, CAST(count(*) AS INTEGER) AS n_rows, CAST(max(len("values")) AS INTEGER) AS max_len,
           bool_and(row_idx IN (SELECT row_idx FROM lats)) AS on_grid,
           count(DISTINCT row_idx) = count(*) AS unique_rows
    FROM country_mask GROUP BY dataset
)
SELECT country, n_rows, max_len, on_grid AND unique_rows AND max_len <= (SELECT n FROM lon_len) AS ok
FROM per_country
