-- Area of a 0.5 degree cell per target latitude, on the WGS84 ellipsoid and on a sphere.
WITH lat AS (
    SELECT row_idx AS lat_idx, CAST("values"[1] AS DOUBLE) AS lat,
           sin(radians(CAST("values"[1] AS DOUBLE) + 0.25)) AS n,
           sin(radians(CAST("values"[1] AS DOUBLE) - 0.25)) AS s
    FROM grid_template WHERE dataset = 'lat'
),
c AS (SELECT CAST(6356752.314245 AS DOUBLE) AS b, CAST(0.00669437999014 AS DOUBLE) AS e2,
                 sqrt(CAST(0.00669437999014 AS DOUBLE)) AS e, radians(0.5) AS dlon)
SELECT lat_idx, lat,
       c.b * c.b * c.dlon / 2 * ((n / (1 - c.e2 * n * n) + atanh(c.e * n) / c.e)
                                 - (s / (1 - c.e2 * s * s) + atanh(c.e * s) / c.e)) AS area_wgs84,
       CAST(6371007.181 AS DOUBLE) * CAST(6371007.181 AS DOUBLE) * c.dlon * (n - s) AS area_sphere
FROM lat, c
