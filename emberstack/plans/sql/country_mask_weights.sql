-- Non-zero country mask elements as sparse weights.
WITH cells AS (
    SELECT dataset AS country, row_idx AS lat_idx, generate_subscripts("values", 1) - 1 AS lon_idx,
           unnest("values") AS w
    FROM country_mask
)
SELECT country, lat_idx, CAST(lon_idx AS INTEGER) AS lon_idx, CAST(w AS DOUBLE) AS weight
FROM cells WHERE w != 0
