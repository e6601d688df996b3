-- Per-sample distance step of runs started on or after 2025-07-16 (as of 2025-09-24 minus 70 days).
WITH elig AS (
  SELECT athlete_id, activity_id FROM activity_store
  WHERE sport = 'running' AND start_time_gmt IS NOT NULL AND CAST(start_time_gmt AS DATE) >= DATE '2025-07-16'
), d AS (
  SELECT s.athlete_id, s.activity_id, s.record_number, s.timestamp, s.speed,
         coalesce(s.distance - lag(s.distance) OVER (PARTITION BY s.athlete_id, s.activity_id ORDER BY s.timestamp, s.record_number), 0.0) AS distance_delta,
         s.speed * 3.6::DOUBLE AS speed_kmh,
         CASE WHEN speed * 3.6::DOUBLE >= 0 AND speed * 3.6::DOUBLE < 13 THEN 1 WHEN speed * 3.6::DOUBLE >= 13 AND speed * 3.6::DOUBLE < 16 THEN 2 WHEN speed * 3.6::DOUBLE >= 16 AND speed * 3.6::DOUBLE < 19 THEN 3 WHEN speed * 3.6::DOUBLE >= 19 AND speed * 3.6::DOUBLE < 21 THEN 4 WHEN speed * 3.6::DOUBLE >= 21 AND speed * 3.6::DOUBLE < 30 THEN 5 END AS speed_zone,
         CAST(date_trunc('week', s.timestamp) AS DATE) AS week_start
  FROM sample_store s JOIN elig e ON s.athlete_id = e.athlete_id AND s.activity_id = e.activity_id
  WHERE s.timestamp IS NOT NULL
)
SELECT athlete_id, activity_id, record_number, timestamp, distance_delta, speed_kmh, speed_zone, week_start FROM d
