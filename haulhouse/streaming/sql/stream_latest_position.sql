SELECT truck_id, timezone('UTC', p.ts) AS ts, lat, lon, speed_kph, fuel_pct, temp_c
FROM raw_pings p
QUALIFY 1 = row_number() OVER (
    PARTITION BY truck_id
    ORDER BY p.ts DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, speed_kph DESC NULLS LAST,
             fuel_pct DESC NULLS LAST, temp_c DESC NULLS LAST
)
