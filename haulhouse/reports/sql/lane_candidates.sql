-- uses: gold_dim_lanes
-- The distance comes from the chord between the two points on the unit sphere.
WITH points AS (
    SELECT city, [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)), sin(radians(lat))] AS xyz
    FROM cities
), pairs AS (
    SELECT o.city AS origin_city, d.city AS dest_city,
           1.28 * 6371 * 2 * asin(least(list_distance(o.xyz, d.xyz) / 2, 1)) AS km
    FROM points o JOIN points d ON o.city <> d.city
)
SELECT origin_city, dest_city, round(km)::INT AS distance_km, km / 62 AS driving_hours,
       EXISTS (SELECT 1 FROM gold_dim_lanes l WHERE l.origin_city = p.origin_city AND l.dest_city = p.dest_city) AS served
FROM pairs p WHERE km >= 60
