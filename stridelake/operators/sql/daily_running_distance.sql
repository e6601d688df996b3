-- Running distance per athlete and calendar day.
SELECT athlete_id, CAST(start_time_gmt AS DATE) AS activity_date, count(*) AS runs, sum(distance_m) / 1000 AS total_distance_km
FROM activity_store WHERE sport = 'running' AND start_time_gmt IS NOT NULL
GROUP BY athlete_id, activity_date
