-- Source latitude per grid row and longitude per grid column (all files agree).
WITH lon AS (
    SELECT generate_subscripts("values", 1) - 1 AS idx, unnest("values") AS coord FROM fire_raster WHERE dataset = 'lon'
)
SELECT 'lat' AS axis, row_idx AS idx, CAST(min("values"[1]) AS DOUBLE) AS coord FROM fire_raster
WHERE dataset = 'lat' GROUP BY row_idx
UNION ALL
SELECT 'lon' AS axis, CAST(idx AS INTEGER) AS idx, CAST(min(coord) AS DOUBLE) AS coord FROM lon GROUP BY idx
