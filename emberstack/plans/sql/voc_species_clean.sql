-- VOC species flagged exactly 'y', with cleaned names and weights on both bases.
SELECT species, regexp_replace(species, '^([A-Za-z0-9_]+) *\(.*\)$', '\1') AS em, 1.0 AS weight_voc,
       CASE WHEN molecular_weight = 0 THEN NULL ELSE carbon_weight / molecular_weight END AS weight_c
FROM voc_species WHERE nmvoc = 'y'
