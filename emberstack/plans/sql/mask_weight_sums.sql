-- Per target cell: countries with a non-zero weight there and their total weight.
WITH cells AS (
    SELECT dataset AS country, row_idx AS lat_idx, generate_subscripts("values", 1) - 1 AS lon_idx,
           unnest("values") AS w
    FROM country_mask
)
SELECT lat_idx, CAST(lon_idx AS INTEGER) AS lon_idx, CAST(count(*) AS INTEGER) AS n_countries,
       sum(CAST(w AS DOUBLE)) AS weight_sum
FROM cells WHERE w != 0 GROUP BY ALL
