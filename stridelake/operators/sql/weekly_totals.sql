-- Weekly running distance across the five speed zones, latest ten weeks with data.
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
, weeks AS (
  SELECT athlete_id, week_start, dense_rank() OVER (PARTITION BY athlete_id ORDER BY week_start DESC) AS r
  FROM d WHERE athlete_id IN (SELECT athlete_id FROM d GROUP BY athlete_id HAVING count(speed) > 0)
  GROUP BY athlete_id, week_start
), grid AS (
  SELECT w.athlete_id, w.week_start, z.speed_zone FROM weeks w, (VALUES (1), (2), (3), (4), (5)) z(speed_zone)
  WHERE w.r <= 10
), vol AS (
  SELECT g.athlete_id, g.week_start, g.speed_zone, coalesce(sum(d.distance_delta), 0.0) AS distance_m
  FROM grid g LEFT JOIN d ON d.athlete_id = g.athlete_id AND d.week_start = g.week_start AND d.speed_zone = g.speed_zone
  GROUP BY g.athlete_id, g.week_start, g.speed_zone
)
SELECT athlete_id, week_start, sum(distance_m / 1000) AS distance_km FROM vol GROUP BY athlete_id, week_start
