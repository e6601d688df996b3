-- Weekly running distance by speed zone with each athlete's own speed edges.
WITH e0 AS (
  SELECT athlete_id,
         coalesce(hr_zone_edges IS NOT NULL AND len(hr_zone_edges) = 6 AND list_count(hr_zone_edges) = 6 AND hr_zone_edges[2] > hr_zone_edges[1] AND hr_zone_edges[3] > hr_zone_edges[2] AND hr_zone_edges[4] > hr_zone_edges[3] AND hr_zone_edges[5] > hr_zone_edges[4] AND hr_zone_edges[6] > hr_zone_edges[5], false) AS hr_personal,
         CASE WHEN coalesce(hr_zone_edges IS NOT NULL AND len(hr_zone_edges) = 6 AND list_count(hr_zone_edges) = 6 AND hr_zone_edges[2] > hr_zone_edges[1] AND hr_zone_edges[3] > hr_zone_edges[2] AND hr_zone_edges[4] > hr_zone_edges[3] AND hr_zone_edges[5] > hr_zone_edges[4] AND hr_zone_edges[6] > hr_zone_edges[5], false) THEN CAST(hr_zone_edges AS DOUBLE[]) ELSE [0, 153, 173, 188, 195, 204]::DOUBLE[] END AS hr_edges,
         coalesce(speed_zone_edges_kmh IS NOT NULL AND len(speed_zone_edges_kmh) = 6 AND list_count(speed_zone_edges_kmh) = 6 AND speed_zone_edges_kmh[2] > speed_zone_edges_kmh[1] AND speed_zone_edges_kmh[3] > speed_zone_edges_kmh[2] AND speed_zone_edges_kmh[4] > speed_zone_edges_kmh[3] AND speed_zone_edges_kmh[5] > speed_zone_edges_kmh[4] AND speed_zone_edges_kmh[6] > speed_zone_edges_kmh[5], false) AS speed_personal,
         CASE WHEN coalesce(speed_zone_edges_kmh IS NOT NULL AND len(speed_zone_edges_kmh) = 6 AND list_count(speed_zone_edges_kmh) = 6 AND speed_zone_edges_kmh[2] > speed_zone_edges_kmh[1] AND speed_zone_edges_kmh[3] > speed_zone_edges_kmh[2] AND speed_zone_edges_kmh[4] > speed_zone_edges_kmh[3] AND speed_zone_edges_kmh[5] > speed_zone_edges_kmh[4] AND speed_zone_edges_kmh[6] > speed_zone_edges_kmh[5], false) THEN CAST(speed_zone_edges_kmh AS DOUBLE[]) ELSE [0, 13, 16, 19, 21, 30]::DOUBLE[] END AS speed_edges
  FROM athletes
), elig AS (
  SELECT athlete_id, activity_id FROM activity_store
  WHERE sport = 'running' AND start_time_gmt IS NOT NULL AND CAST(start_time_gmt AS DATE) >= DATE '2025-07-16'
), d AS (
  SELECT s.athlete_id, s.activity_id, s.record_number, s.timestamp, s.speed,
         coalesce(s.distance - lag(s.distance) OVER (PARTITION BY s.athlete_id, s.activity_id ORDER BY s.timestamp, s.record_number), 0.0) AS distance_delta,
         s.speed * 3.6::DOUBLE AS speed_kmh,
         CASE WHEN s.speed * 3.6::DOUBLE >= coalesce(pe.ed, [0, 13, 16, 19, 21, 30]::DOUBLE[])[1] AND s.speed * 3.6::DOUBLE < coalesce(pe.ed, [0, 13, 16, 19, 21, 30]::DOUBLE[])[2] THEN 1 WHEN s.speed * 3.6::DOUBLE >= coalesce(pe.ed, [0, 13, 16, 19, 21, 30]::DOUBLE[])[2] AND s.speed * 3.6::DOUBLE < coalesce(pe.ed, [0, 13, 16, 19, 21, 30]::DOUBLE[])[3] THEN 2 WHEN s.speed * 3.6::DOUBLE >= coalesce(pe.ed, [0, 13, 16, 19, 21, 30]::DOUBLE[])[3] AND s.speed * 3.6::DOUBLE < coalesce(pe.ed, [0, 13, 16, 19, 21, 30]::DOUBLE[])[4] THEN 3 WHEN s.speed * 3.6::DOUBLE >= coalesce(pe.ed, [0, 13, 16, 19, 21, 30]::DOUBLE[])[4] AND s.speed * 3.6::DOUBLE < coalesce(pe.ed, [0, 13, 16, 19, 21, 30]::DOUBLE[])[5] THEN 4 WHEN s.speed * 3.6::DOUBLE >= coalesce(pe.ed, [0, 13, 16, 19, 21, 30]::DOUBLE[])[5] AND s.speed * 3.6::DOUBLE < coalesce(pe.ed, [0, 13, 16, 19, 21, 30]::DOUBLE[])[6] THEN 5 END AS speed_zone,
         CAST(date_trunc('week', s.timestamp) AS DATE) AS week_start
  FROM sample_store s JOIN elig e ON s.athlete_id = e.athlete_id AND s.activity_id = e.activity_id
  LEFT JOIN (SELECT athlete_id, speed_edges AS ed FROM e0) pe ON pe.athlete_id = s.athlete_id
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
SELECT athlete_id, week_start, speed_zone, CASE speed_zone WHEN 1 THEN 'Z1 - Endurance' WHEN 2 THEN 'Z2 - Marathon' WHEN 3 THEN 'Z3 - Seuil' WHEN 4 THEN 'Z4 - VMA' WHEN 5 THEN 'Z5 - Max' END AS zone_label, distance_m, distance_m / 1000 AS distance_km FROM vol
