-- World rows of the release: sum over every country row per gas, sector and year.
WITH pairs AS (
    SELECT DISTINCT sectors_59_2024 AS sector_59, harmonization_sectors AS sector
    FROM sector_mapping
    WHERE sectors_59_2024 IS NOT NULL AND harmonization_sectors IS NOT NULL
),
src AS (SELECT * FROM inventory_raw WHERE units IS NOT NULL),
cells AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^X[0-9]+$'))))
SELECT c.em AS gas, p.sector,
       CASE WHEN c.em = 'N2O' THEN NULL ELSE 'Mt ' || c.em || '/yr' END AS unit,
       CAST(substr(label, 2) AS INTEGER) AS year,
       0.001 * coalesce(sum(CASE WHEN isnan(v) THEN NULL ELSE v END), 0) AS value
FROM cells c JOIN pairs p ON c.sector = p.sector_59
GROUP BY ALL
