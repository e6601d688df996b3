-- Minutes per heart-rate zone of every stored activity with a heart-rate sample.
WITH z AS (
  SELECT s.athlete_id, s.activity_id, CASE WHEN heart_rate >= 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END AS zone
  FROM sample_store s
  WHERE s.heart_rate IS NOT NULL
    AND EXISTS (SELECT 1 FROM activity_store a WHERE a.athlete_id = s.athlete_id AND a.activity_id = s.activity_id)
)
SELECT athlete_id, activity_id,
       CAST(count(*) FILTER (WHERE zone = 1) AS DOUBLE) / 60 AS z1_minutes,
       CAST(count(*) FILTER (WHERE zone = 2) AS DOUBLE) / 60 AS z2_minutes,
       CAST(count(*) FILTER (WHERE zone = 3) AS DOUBLE) / 60 AS z3_minutes,
       CAST(count(*) FILTER (WHERE zone = 4) AS DOUBLE) / 60 AS z4_minutes,
       CAST(count(*) FILTER (WHERE zone = 5) AS DOUBLE) / 60 AS z5_minutes
FROM z GROUP BY athlete_id, activity_id
