-- Key figures per athlete for September 2025 (this month as of 2025-09-24).
SELECT athlete_id, 'this_month' AS preset, DATE '2025-09-01' AS start_date, DATE '2025-09-30' AS end_date,
       count(*) AS sessions, coalesce(sum(distance_m) / 1000, 0.0) AS total_km,
       coalesce(sum(total_timer_time_s) / 60, 0.0) AS timer_minutes
FROM activity_store WHERE CAST(start_time_gmt AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
GROUP BY athlete_id
