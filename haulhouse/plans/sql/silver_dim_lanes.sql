SELECT lane_id, origin_city, dest_city, try_cast(l.distance_km AS INT) AS distance_km,
       try_cast(l.std_transit_hours AS DOUBLE) AS std_transit_hours, max(landing_date) AS landing_date
FROM raw_lanes l
GROUP BY lane_id, origin_city, dest_city, l.distance_km, l.std_transit_hours
