-- Source sectors with two or more distinct targets.
WITH pairs AS (
    SELECT DISTINCT sectors_59_2024 AS sector_59, harmonization_sectors AS sector
    FROM sector_mapping
    WHERE sectors_59_2024 IS NOT NULL AND harmonization_sectors IS NOT NULL
)
SELECT sector_59, CAST(count(*) AS INTEGER) AS n_targets, list_sort(list(sector)) AS targets
FROM pairs GROUP BY sector_59 HAVING count(*) >= 2
