-- (gas, unit) pairs found on one side only: converted data against the wanted units.
WITH pairs AS (
    SELECT DISTINCT sectors_59_2024 AS sector_59 FROM sector_mapping
    WHERE sectors_59_2024 IS NOT NULL AND harmonization_sectors IS NOT NULL
),
data AS (
    SELECT DISTINCT em, 'Mt ' || trim(regexp_replace(units, '^kt', '')) || '/yr' AS unit
    FROM inventory_raw WHERE units IS NOT NULL AND sector IN (SELECT sector_59 FROM pairs)
),
wanted(em, unit) AS (VALUES
    ('BC', 'Mt BC/yr'), ('CH4', 'Mt CH4/yr'), ('CO', 'Mt CO/yr'), ('CO2', 'Mt CO2/yr'),
    ('NH3', 'Mt NH3/yr'), ('NMVOC', 'Mt NMVOC/yr'), ('NOx', 'Mt NOx/yr'), ('OC', 'Mt OC/yr'),
    ('SO2', 'Mt SO2/yr'))
SELECT em, unit, 'data' AS side FROM (SELECT * FROM data EXCEPT SELECT * FROM wanted)
UNION ALL
SELECT em, unit, 'wanted' AS side FROM (SELECT * FROM wanted EXCEPT SELECT * FROM data)
