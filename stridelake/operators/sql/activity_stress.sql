-- Stress of each activity started in 2025 with a heart-rate sample: zTRIMP (0 bpm unzoned) x multiplier.
WITH counts AS (
  SELECT athlete_id, activity_id, CAST(coalesce(sum(CASE WHEN heart_rate > 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END), 0) AS DOUBLE) / 60 AS ztrimp
  FROM sample_store WHERE heart_rate IS NOT NULL GROUP BY athlete_id, activity_id
), stress AS (
  SELECT a.athlete_id, a.activity_id, CAST(a.start_time_gmt AS DATE) AS activity_date, c.ztrimp,
         (CASE WHEN a.workout_rpe <= 4 THEN 90 WHEN a.workout_rpe <= 6 THEN 100 WHEN a.workout_rpe <= 8 THEN 115 ELSE 130 END
          + CASE WHEN a.workout_feel <= 30 THEN 10 WHEN a.workout_feel >= 70 THEN -10 ELSE 0 END) / 100.0::DOUBLE AS total_multiplier
  FROM activity_store a JOIN counts c ON a.athlete_id = c.athlete_id AND a.activity_id = c.activity_id
  WHERE CAST(a.start_time_gmt AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
)
SELECT athlete_id, activity_id, activity_date, ztrimp, total_multiplier, ztrimp * total_multiplier AS activity_stress
FROM stress
