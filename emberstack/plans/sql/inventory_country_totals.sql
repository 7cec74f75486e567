-- Release country rows summed over sectors per gas, merged country and year.
WITH pairs AS (
    SELECT DISTINCT sectors_59_2024 AS sector_59, harmonization_sectors AS sector
    FROM sector_mapping
    WHERE sectors_59_2024 IS NOT NULL AND harmonization_sectors IS NOT NULL
),
src AS (SELECT * FROM inventory_raw WHERE units IS NOT NULL),
cells AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^X[0-9]+$')))),
mapped AS (
    SELECT c.em,
           CASE WHEN c.country IN ('isr', 'pse') THEN 'isr_pse'
                WHEN c.country IN ('sdn', 'ssd') THEN 'sdn_ssd'
                WHEN c.country IN ('srb', 'srb (kosovo)') THEN 'srb_ksv'
                ELSE c.country END AS country,
           p.sector, CAST(substr(label, 2) AS INTEGER) AS year, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
    FROM cells c JOIN pairs p ON c.sector = p.sector_59
),
per_sector AS (
    SELECT em, country, sector, year, 0.001 * coalesce(sum(v), 0) AS value FROM mapped GROUP BY ALL
)
SELECT em AS gas, country, year, sum(value) AS value FROM per_sector GROUP BY ALL
