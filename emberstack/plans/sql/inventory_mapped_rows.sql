-- Inventory rows on harmonized sectors in Mt/yr, before summing.
WITH pairs AS (
    SELECT DISTINCT sectors_59_2024 AS sector_59, harmonization_sectors AS sector
    FROM sector_mapping
    WHERE sectors_59_2024 IS NOT NULL AND harmonization_sectors IS NOT NULL
),
src AS (SELECT * FROM inventory_raw WHERE units IS NOT NULL),
cells AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^X[0-9]+$'))))
SELECT c.em, c.country, p.sector_59, p.sector,
       'Mt ' || trim(regexp_replace(c.units, '^kt', '')) || '/yr' AS unit,
       CAST(substr(label, 2) AS INTEGER) AS year,
       0.001 * CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM cells c JOIN pairs p ON c.sector = p.sector_59
