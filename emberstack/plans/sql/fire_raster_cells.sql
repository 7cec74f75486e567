-- Every non-zero element of the total and share datasets as a long cell row; NaN becomes NULL.
WITH totals AS (
    SELECT file_name, substr(dataset, 11, 2) AS mm, regexp_extract(dataset, '^emissions/[0-9]{2}/([^/]+)$', 1) AS var,
           'total' AS kind, CAST(NULL AS VARCHAR) AS fire_type, row_idx, "values"
    FROM fire_raster WHERE regexp_matches(dataset, '^emissions/[0-9]{2}/[^/]+$')
),
shares AS (
    SELECT file_name, substr(dataset, 11, 2) AS mm,
           regexp_extract(dataset, '^emissions/[0-9]{2}/partitioning/(.+)_([^_]+)$', 1) AS var, 'share' AS kind,
           regexp_extract(dataset, '^emissions/[0-9]{2}/partitioning/(.+)_([^_]+)$', 2) AS fire_type, row_idx, "values"
    FROM fire_raster WHERE regexp_matches(dataset, '^emissions/[0-9]{2}/partitioning/.+_[^_]+$')
),
cells AS (
    SELECT file_name, mm, var, kind, fire_type, row_idx, generate_subscripts("values", 1) - 1 AS col_idx,
           CAST(unnest("values") AS DOUBLE) AS v
    FROM (SELECT * FROM totals UNION ALL SELECT * FROM shares)
)
SELECT CAST(split_part(regexp_replace(file_name, '\.[^.]*$', ''), '_', 2) AS INTEGER) AS year,
       CAST(mm AS INTEGER) AS month, make_date(CAST(split_part(regexp_replace(file_name, '\.[^.]*$', ''), '_', 2) AS INTEGER), CAST(mm AS INTEGER), 1) AS time,
       var, kind, fire_type, row_idx, CAST(col_idx AS INTEGER) AS col_idx, CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM cells WHERE v != 0 OR isnan(v)
