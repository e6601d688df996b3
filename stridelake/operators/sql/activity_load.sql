-- Every stored activity with its zTRIMP (0 bpm in zone 1), NULL without heart rate.
WITH counts AS (
  SELECT athlete_id, activity_id,
         CAST(coalesce(sum(CASE WHEN heart_rate >= 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END), 0) AS DOUBLE) / 60 AS ztrimp,
         CAST(count(*) FILTER (WHERE CASE WHEN heart_rate >= 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END = 1) AS DOUBLE) / 60 AS z1_minutes,
         CAST(count(*) FILTER (WHERE CASE WHEN heart_rate >= 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END = 2) AS DOUBLE) / 60 AS z2_minutes,
         CAST(count(*) FILTER (WHERE CASE WHEN heart_rate >= 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END = 3) AS DOUBLE) / 60 AS z3_minutes,
         CAST(count(*) FILTER (WHERE CASE WHEN heart_rate >= 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END = 4) AS DOUBLE) / 60 AS z4_minutes,
         CAST(count(*) FILTER (WHERE CASE WHEN heart_rate >= 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END = 5) AS DOUBLE) / 60 AS z5_minutes
  FROM sample_store WHERE heart_rate IS NOT NULL GROUP BY athlete_id, activity_id
), latest AS (
  SELECT athlete_id, activity_id, start_time_gmt, sport, distance_m,
         row_number() OVER (PARTITION BY athlete_id ORDER BY start_time_gmt DESC NULLS LAST, activity_id DESC) AS rank
  FROM activity_store
)
SELECT a.athlete_id, a.activity_id, a.start_time_gmt, a.sport, a.distance_m, c.ztrimp
FROM activity_store a LEFT JOIN counts c ON a.athlete_id = c.athlete_id AND a.activity_id = c.activity_id
