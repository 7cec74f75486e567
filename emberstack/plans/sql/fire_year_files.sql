-- One row per fire file: year, beta flag, months of DM, datasets, grid rows, completeness, and whether another file gives its year.
WITH trip AS (SELECT DISTINCT file_name, dataset, row_idx FROM fire_raster),
per_file AS (
    SELECT file_name, count(DISTINCT dataset) AS n_datasets, count(DISTINCT row_idx) AS n_grid_rows,
           count(DISTINCT CASE WHEN regexp_matches(dataset, '^emissions/[0-9]{2}/DM$')
                               THEN substr(dataset, 11, 2) END) AS n_months,
           count(*) AS pairs
    FROM trip GROUP BY file_name
)
SELECT file_name,
       CAST(split_part(regexp_replace(file_name, '\.[^.]*$', ''), '_', 2) AS INTEGER) AS year,
       ends_with(regexp_replace(file_name, '\.[^.]*$', ''), '_beta') AS beta,
       CAST(n_months AS INTEGER) AS n_months, CAST(n_datasets AS INTEGER) AS n_datasets,
       CAST(n_grid_rows AS INTEGER) AS n_grid_rows, pairs = n_datasets * n_grid_rows AS complete,
       count(*) OVER (PARTITION BY split_part(regexp_replace(file_name, '\.[^.]*$', ''), '_', 2)) > 1 AS repeated_year
FROM per_file
