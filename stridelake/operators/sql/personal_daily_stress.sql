-- Daily stress (2025) with each athlete's own heart-rate edges; 0 bpm at the lowest edge is unzoned.
WITH e AS (
  SELECT athlete_id,
         coalesce(hr_zone_edges IS NOT NULL AND len(hr_zone_edges) = 6 AND list_count(hr_zone_edges) = 6 AND hr_zone_edges[2] > hr_zone_edges[1] AND hr_zone_edges[3] > hr_zone_edges[2] AND hr_zone_edges[4] > hr_zone_edges[3] AND hr_zone_edges[5] > hr_zone_edges[4] AND hr_zone_edges[6] > hr_zone_edges[5], false) AS hr_personal,
         CASE WHEN coalesce(hr_zone_edges IS NOT NULL AND len(hr_zone_edges) = 6 AND list_count(hr_zone_edges) = 6 AND hr_zone_edges[2] > hr_zone_edges[1] AND hr_zone_edges[3] > hr_zone_edges[2] AND hr_zone_edges[4] > hr_zone_edges[3] AND hr_zone_edges[5] > hr_zone_edges[4] AND hr_zone_edges[6] > hr_zone_edges[5], false) THEN CAST(hr_zone_edges AS DOUBLE[]) ELSE [0, 153, 173, 188, 195, 204]::DOUBLE[] END AS hr_edges,
         coalesce(speed_zone_edges_kmh IS NOT NULL AND len(speed_zone_edges_kmh) = 6 AND list_count(speed_zone_edges_kmh) = 6 AND speed_zone_edges_kmh[2] > speed_zone_edges_kmh[1] AND speed_zone_edges_kmh[3] > speed_zone_edges_kmh[2] AND speed_zone_edges_kmh[4] > speed_zone_edges_kmh[3] AND speed_zone_edges_kmh[5] > speed_zone_edges_kmh[4] AND speed_zone_edges_kmh[6] > speed_zone_edges_kmh[5], false) AS speed_personal,
         CASE WHEN coalesce(speed_zone_edges_kmh IS NOT NULL AND len(speed_zone_edges_kmh) = 6 AND list_count(speed_zone_edges_kmh) = 6 AND speed_zone_edges_kmh[2] > speed_zone_edges_kmh[1] AND speed_zone_edges_kmh[3] > speed_zone_edges_kmh[2] AND speed_zone_edges_kmh[4] > speed_zone_edges_kmh[3] AND speed_zone_edges_kmh[5] > speed_zone_edges_kmh[4] AND speed_zone_edges_kmh[6] > speed_zone_edges_kmh[5], false) THEN CAST(speed_zone_edges_kmh AS DOUBLE[]) ELSE [0, 13, 16, 19, 21, 30]::DOUBLE[] END AS speed_edges
  FROM athletes
), x AS (
  SELECT s.athlete_id, s.activity_id, coalesce(e.hr_personal, false) AS personal,
         coalesce(e.hr_edges, [0, 153, 173, 188, 195, 204]::DOUBLE[]) AS ed, s.heart_rate
  FROM sample_store s LEFT JOIN e ON e.athlete_id = s.athlete_id WHERE s.heart_rate IS NOT NULL
), zz AS (
  SELECT s.athlete_id, s.activity_id, s.personal, CASE WHEN s.heart_rate > s.ed[1] AND s.heart_rate <= s.ed[2] THEN 1 WHEN s.heart_rate > s.ed[2] AND s.heart_rate <= s.ed[3] THEN 2 WHEN s.heart_rate > s.ed[3] AND s.heart_rate <= s.ed[4] THEN 3 WHEN s.heart_rate > s.ed[4] AND s.heart_rate <= s.ed[5] THEN 4 WHEN s.heart_rate > s.ed[5] AND s.heart_rate <= s.ed[6] THEN 5 END AS zone FROM x s
), counts AS (
  SELECT athlete_id, activity_id, personal,
         count(*) FILTER (WHERE zone = 1) AS n1, count(*) FILTER (WHERE zone = 2) AS n2, count(*) FILTER (WHERE zone = 3) AS n3,
         count(*) FILTER (WHERE zone = 4) AS n4, count(*) FILTER (WHERE zone = 5) AS n5
  FROM zz GROUP BY athlete_id, activity_id, personal
)
, stress AS (
  SELECT a.athlete_id, CAST(a.start_time_gmt AS DATE) AS activity_date,
         CAST(c.n1 + 2 * c.n2 + 3 * c.n3 + 4 * c.n4 + 5 * c.n5 AS DOUBLE) / 60
         * ((CASE WHEN a.workout_rpe <= 4 THEN 90 WHEN a.workout_rpe <= 6 THEN 100 WHEN a.workout_rpe <= 8 THEN 115 ELSE 130 END
          + CASE WHEN a.workout_feel <= 30 THEN 10 WHEN a.workout_feel >= 70 THEN -10 ELSE 0 END) / 100.0::DOUBLE) AS activity_stress
  FROM activity_store a JOIN counts c ON a.athlete_id = c.athlete_id AND a.activity_id = c.activity_id
  WHERE CAST(a.start_time_gmt AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT athlete_id, activity_date, count(*) AS activities_scored, sum(activity_stress) AS daily_stress_score
FROM stress GROUP BY athlete_id, activity_date
