-- Distinct (source sector, harmonized sector) pairs with both set.
SELECT DISTINCT sectors_59_2024 AS sector_59, harmonization_sectors AS sector
FROM sector_mapping
WHERE sectors_59_2024 IS NOT NULL AND harmonization_sectors IS NOT NULL
