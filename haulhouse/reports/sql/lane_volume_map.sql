-- uses: star_facts
SELECT origin_city, dest_city, o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS dest_lat, d.lon AS dest_lon,
       count(DISTINCT lane_id) AS lanes, count(*) AS shipments, sum(revenue)::DOUBLE AS total_revenue
FROM star_facts LEFT JOIN cities o ON o.city = origin_city LEFT JOIN cities d ON d.city = dest_city
GROUP BY ALL
