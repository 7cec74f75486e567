-- Keys on two or more rows, and how many of those rows are exact copies.
WITH per_row AS (
    SELECT em, country, sector, count(*) AS n FROM inventory_raw GROUP BY ALL
),
per_key AS (
    SELECT em, country, sector, count(*) AS n_rows FROM inventory_raw GROUP BY em, country, sector
),
distinct_rows AS (
    SELECT em, country, sector, count(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM inventory_raw) GROUP BY em, country, sector
)
SELECT k.em, k.country, k.sector, k.n_rows, k.n_rows - d.n_distinct AS n_copies
FROM per_key k JOIN distinct_rows d USING (em, country, sector)
WHERE k.n_rows >= 2
