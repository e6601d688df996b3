-- September 2025 activity list, newest first per athlete.
SELECT athlete_id, activity_id,
       CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY start_time_gmt DESC, activity_id DESC) AS INTEGER) AS position,
       start_time_gmt, sport, distance_m / 1000 AS distance_km, total_timer_time_s / 60 AS timer_minutes,
       total_ascent, avg_hr, workout_rpe, workout_feel
FROM activity_store WHERE CAST(start_time_gmt AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
