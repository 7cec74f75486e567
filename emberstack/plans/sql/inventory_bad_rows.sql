-- Rows the release cannot place, with the reason and the count of present year cells.
WITH sources AS (
    SELECT DISTINCT sectors_59_2024 AS sector FROM sector_mapping
    WHERE sectors_59_2024 IS NOT NULL AND harmonization_sectors IS NOT NULL
),
numbered AS (
    SELECT row_number() OVER () AS rid, * FROM inventory_raw
),
present AS (
    SELECT rid, count(*) FILTER (WHERE NOT isnan(v)) AS n
    FROM (SELECT * FROM numbered UNPIVOT (v FOR label IN (COLUMNS('^X[0-9]+$'))))
    GROUP BY rid
),
tagged AS (
    SELECT r.rid, r.em, r.country, r.sector, r.units,
           CASE WHEN r.units IS NULL THEN 'null_units'
                WHEN r.sector NOT IN (SELECT sector FROM sources) THEN 'unmapped_sector' END AS reason
    FROM numbered r
)
SELECT t.em, t.country, t.sector, t.units, t.reason, CAST(coalesce(p.n, 0) AS INTEGER) AS n_values
FROM tagged t LEFT JOIN present p USING (rid)
WHERE t.reason IS NOT NULL
