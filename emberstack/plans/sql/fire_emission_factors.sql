-- kg of each output gas per kg of dry matter per fire type, NMVOC from VOC species.
WITH header AS (
    SELECT string_split_regex(trim(line), '\s+') AS tokens FROM factor_lines WHERE line_no = 16
),
data AS (
    SELECT string_split_regex(trim(line), '\s+') AS tokens FROM factor_lines
    WHERE trim(line) != '' AND NOT starts_with(ltrim(line), '#')
),
ef AS (
    SELECT tokens[1] AS em, unnest((SELECT tokens[3:] FROM header)) AS sector,
           CAST(unnest(tokens[2:]) AS DOUBLE) AS factor
    FROM data
),
voc AS (
    SELECT regexp_replace(species, '^([A-Za-z0-9_]+) *\(.*\)$', '\1') AS em, 1.0 AS weight_voc,
           CASE WHEN molecular_weight = 0 THEN NULL ELSE carbon_weight / molecular_weight END AS weight_c
    FROM voc_species WHERE nmvoc = 'y'
),
composite AS (
    SELECT ef.sector, coalesce(sum(v.weight_voc * ef.factor), 0) AS factor_voc,
           coalesce(sum(v.weight_c * ef.factor), 0) AS factor_c
    FROM ef LEFT JOIN voc v USING (em) GROUP BY ef.sector
),
gases(em) AS (VALUES ('BC'), ('CH4'), ('CO'), ('CO2'), ('N2O'), ('NH3'), ('NMVOC'), ('NOx'), ('OC'), ('SO2')),
with_voc AS (
    SELECT em, sector, factor FROM ef WHERE em != 'NMVOC'
    UNION ALL SELECT 'NMVOC', sector, factor_voc FROM composite
),
per_dm AS (
    SELECT g.em, f.sector, CASE WHEN dm.factor = 0 THEN NULL ELSE f.factor / dm.factor END AS factor
    FROM gases g JOIN with_voc f USING (em) JOIN (SELECT sector, factor FROM ef WHERE em = 'DM') dm USING (sector)
)
SELECT em, sector, factor FROM per_dm
