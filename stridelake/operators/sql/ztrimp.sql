-- zTRIMP (zone minutes weighted 1 to 5) and zoned sample count per stored activity with heart rate.
WITH z AS (
  SELECT s.athlete_id, s.activity_id, CASE WHEN heart_rate >= 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END AS zone
  FROM sample_store s
  WHERE s.heart_rate IS NOT NULL
    AND EXISTS (SELECT 1 FROM activity_store a WHERE a.athlete_id = s.athlete_id AND a.activity_id = s.activity_id)
)
SELECT athlete_id, activity_id, count(zone) AS zoned_samples,
       CAST(coalesce(sum(zone), 0) AS DOUBLE) / 60 AS ztrimp
FROM z GROUP BY athlete_id, activity_id
