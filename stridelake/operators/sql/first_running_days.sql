-- Each athlete's first five days of running distance.
WITH d AS (
  SELECT athlete_id, CAST(start_time_gmt AS DATE) AS activity_date, sum(distance_m) / 1000 AS total_distance_km
  FROM activity_store WHERE sport = 'running' AND start_time_gmt IS NOT NULL
  GROUP BY athlete_id, activity_date
)
SELECT athlete_id, activity_date, total_distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY activity_date) AS n FROM d
) WHERE n <= 5
