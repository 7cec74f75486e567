-- Mt/yr by gas, country (unmerged), unit and harmonized sector.
WITH pairs AS (
    SELECT DISTINCT sectors_59_2024 AS sector_59, harmonization_sectors AS sector
    FROM sector_mapping
    WHERE sectors_59_2024 IS NOT NULL AND harmonization_sectors IS NOT NULL
),
src AS (SELECT * FROM inventory_raw WHERE units IS NOT NULL),
cells AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^X[0-9]+$')))),
mapped AS (
    SELECT c.em, c.country, 'Mt ' || trim(regexp_replace(c.units, '^kt', '')) || '/yr' AS unit, p.sector,
           CAST(substr(label, 2) AS INTEGER) AS year, 0.001 * CASE WHEN isnan(v) THEN NULL ELSE v END AS v
    FROM cells c JOIN pairs p ON c.sector = p.sector_59
)
SELECT em, country, unit, sector, year, coalesce(sum(v), 0) AS value FROM mapped GROUP BY ALL
