-- Target latitude per template row and longitude per position of the lon row.
SELECT 'lat' AS axis, row_idx AS idx, CAST("values"[1] AS DOUBLE) AS coord FROM grid_template WHERE dataset = 'lat'
UNION ALL
SELECT 'lon' AS axis, CAST(generate_subscripts("values", 1) - 1 AS INTEGER) AS idx, CAST(unnest("values") AS DOUBLE) AS coord
FROM grid_template WHERE dataset = 'lon'
