-- Full outer join of inventory rows and mapping pairs, keeping rows with any missing key.
WITH pairs AS (
    SELECT DISTINCT sectors_59_2024 AS sector_59, harmonization_sectors AS sector
    FROM sector_mapping
    WHERE sectors_59_2024 IS NOT NULL AND harmonization_sectors IS NOT NULL
)
SELECT DISTINCT coalesce(r.sector, p.sector_59) AS sector_59, p.sector
FROM inventory_raw r FULL OUTER JOIN pairs p ON r.sector = p.sector_59
WHERE r.em IS NULL OR r.country IS NULL OR p.sector_59 IS NULL OR r.units IS NULL OR p.sector IS NULL
