-- Stored cell areas of the first fire file by name.
WITH first_file AS (SELECT min(file_name) AS name FROM fire_raster)
SELECT row_idx, CAST(generate_subscripts("values", 1) - 1 AS INTEGER) AS col_idx,
       CAST(unnest("values") AS DOUBLE) AS area_m2
FROM fire_raster WHERE dataset = 'ancill/grid_cell_area' AND file_name = (SELECT name FROM first_file)
