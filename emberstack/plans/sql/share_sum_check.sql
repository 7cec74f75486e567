-- Cells whose fire-type shares do not add up to one where something burned, or are non-zero where nothing did.
WITH dm AS (
    SELECT file_name, substr(dataset, 11, 2) AS mm, row_idx, generate_subscripts("values", 1) - 1 AS col_idx,
           CAST(unnest("values") AS DOUBLE) AS dm
    FROM fire_raster WHERE regexp_matches(dataset, '^emissions/[0-9]{2}/DM$')
),
shares AS (
    SELECT file_name, substr(dataset, 11, 2) AS mm, row_idx, generate_subscripts("values", 1) - 1 AS col_idx,
           CAST(unnest("values") AS DOUBLE) AS share
    FROM fire_raster WHERE regexp_matches(dataset, '^emissions/[0-9]{2}/partitioning/DM_[^_]+$')
),
share_sums AS (SELECT file_name, mm, row_idx, col_idx, sum(share) AS share_sum FROM shares GROUP BY ALL),
cells AS (
    SELECT coalesce(d.file_name, s.file_name) AS file_name, coalesce(d.mm, s.mm) AS mm,
           coalesce(d.row_idx, s.row_idx) AS row_idx, coalesce(d.col_idx, s.col_idx) AS col_idx,
           coalesce(d.dm, 0) AS dm, coalesce(s.share_sum, 0) AS share_sum
    FROM dm d FULL OUTER JOIN share_sums s USING (file_name, mm, row_idx, col_idx)
)
SELECT CAST(split_part(regexp_replace(file_name, '\.[^.]*$', ''), '_', 2) AS INTEGER) AS year,
       CAST(mm AS INTEGER) AS month, row_idx, CAST(col_idx AS INTEGER) AS col_idx, dm, share_sum
FROM cells
WHERE (dm != 0 AND abs(share_sum - 1) > 0.001) OR (dm = 0 AND share_sum != 0)
