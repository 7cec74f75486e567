-- Monthly dry matter per fire type and source cell: DM total x fire-type share.
WITH dm AS (
    SELECT file_name, substr(dataset, 11, 2) AS mm, row_idx, generate_subscripts("values", 1) - 1 AS col_idx,
           unnest("values") AS total
    FROM fire_raster WHERE regexp_matches(dataset, '^emissions/[0-9]{2}/DM$')
),
shares AS (
    SELECT file_name, substr(dataset, 11, 2) AS mm, regexp_extract(dataset, '_([^_]+)$', 1) AS fire_type, row_idx,
           generate_subscripts("values", 1) - 1 AS col_idx, unnest("values") AS share
    FROM fire_raster WHERE regexp_matches(dataset, '^emissions/[0-9]{2}/partitioning/DM_[^_]+$')
)
SELECT CAST(split_part(regexp_replace(dm.file_name, '\.[^.]*$', ''), '_', 2) AS INTEGER) AS year,
       CAST(dm.mm AS INTEGER) AS month, s.fire_type, dm.row_idx, CAST(dm.col_idx AS INTEGER) AS col_idx,
       CAST(dm.total AS DOUBLE) * CAST(s.share AS DOUBLE) AS dm
FROM dm JOIN shares s USING (file_name, mm, row_idx, col_idx)
WHERE CAST(dm.total AS DOUBLE) * CAST(s.share AS DOUBLE) != 0
