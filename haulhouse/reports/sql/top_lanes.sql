-- uses: star_facts
SELECT lane_id, (row_number() OVER (ORDER BY count(*) DESC, lane_id))::INT AS demand_rank, origin_city, dest_city,
       count(*) AS shipments, count(*) / sum(count(*)) OVER () AS demand_share
FROM star_facts GROUP BY lane_id, origin_city, dest_city
QUALIFY demand_rank <= 120
