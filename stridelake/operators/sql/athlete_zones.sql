-- Ten zone rows per athlete, personal edges when valid, else the defaults.
WITH e AS (
  SELECT athlete_id,
         coalesce(hr_zone_edges IS NOT NULL AND len(hr_zone_edges) = 6 AND list_count(hr_zone_edges) = 6 AND hr_zone_edges[2] > hr_zone_edges[1] AND hr_zone_edges[3] > hr_zone_edges[2] AND hr_zone_edges[4] > hr_zone_edges[3] AND hr_zone_edges[5] > hr_zone_edges[4] AND hr_zone_edges[6] > hr_zone_edges[5], false) AS hr_personal,
         CASE WHEN coalesce(hr_zone_edges IS NOT NULL AND len(hr_zone_edges) = 6 AND list_count(hr_zone_edges) = 6 AND hr_zone_edges[2] > hr_zone_edges[1] AND hr_zone_edges[3] > hr_zone_edges[2] AND hr_zone_edges[4] > hr_zone_edges[3] AND hr_zone_edges[5] > hr_zone_edges[4] AND hr_zone_edges[6] > hr_zone_edges[5], false) THEN CAST(hr_zone_edges AS DOUBLE[]) ELSE [0, 153, 173, 188, 195, 204]::DOUBLE[] END AS hr_edges,
         coalesce(speed_zone_edges_kmh IS NOT NULL AND len(speed_zone_edges_kmh) = 6 AND list_count(speed_zone_edges_kmh) = 6 AND speed_zone_edges_kmh[2] > speed_zone_edges_kmh[1] AND speed_zone_edges_kmh[3] > speed_zone_edges_kmh[2] AND speed_zone_edges_kmh[4] > speed_zone_edges_kmh[3] AND speed_zone_edges_kmh[5] > speed_zone_edges_kmh[4] AND speed_zone_edges_kmh[6] > speed_zone_edges_kmh[5], false) AS speed_personal,
         CASE WHEN coalesce(speed_zone_edges_kmh IS NOT NULL AND len(speed_zone_edges_kmh) = 6 AND list_count(speed_zone_edges_kmh) = 6 AND speed_zone_edges_kmh[2] > speed_zone_edges_kmh[1] AND speed_zone_edges_kmh[3] > speed_zone_edges_kmh[2] AND speed_zone_edges_kmh[4] > speed_zone_edges_kmh[3] AND speed_zone_edges_kmh[5] > speed_zone_edges_kmh[4] AND speed_zone_edges_kmh[6] > speed_zone_edges_kmh[5], false) THEN CAST(speed_zone_edges_kmh AS DOUBLE[]) ELSE [0, 13, 16, 19, 21, 30]::DOUBLE[] END AS speed_edges
  FROM athletes
)
SELECT e.athlete_id, z.zone_kind, z.zone,
       CASE WHEN z.zone_kind = 'hr' THEN e.hr_edges[z.zone] ELSE e.speed_edges[z.zone] END AS lower_edge,
       CASE WHEN z.zone_kind = 'hr' THEN e.hr_edges[z.zone + 1] ELSE e.speed_edges[z.zone + 1] END AS upper_edge,
       CASE WHEN z.zone_kind = 'hr' THEN e.hr_personal ELSE e.speed_personal END AS personal
FROM e, (VALUES ('hr', 1), ('hr', 2), ('hr', 3), ('hr', 4), ('hr', 5), ('speed', 1), ('speed', 2), ('speed', 3), ('speed', 4), ('speed', 5)) z(zone_kind, zone)
