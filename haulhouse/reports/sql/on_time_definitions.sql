-- uses: star_facts
SELECT year_month, service_type, count(*) AS shipments, avg(on_time) AS otd_pct,
       count(*) FILTER (on_time_flag) / count(*) AS otd_flag_pct, avg(on_time_flag::INT) AS otd_known_flag_pct,
       count(*) FILTER (on_time_flag AND on_time = 0) AS flagged_but_late,
       count(*) FILTER (NOT on_time_flag AND on_time = 1) AS unflagged_but_on_time
FROM star_facts GROUP BY ALL
