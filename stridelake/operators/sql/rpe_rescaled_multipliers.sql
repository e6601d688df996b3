-- Multipliers with RPE divided by ten for athletes whose watch stores it times ten.
WITH v AS (
  SELECT a.athlete_id, a.activity_id, t.rpe_scale, a.workout_feel,
         CASE WHEN t.rpe_scale = 10 THEN a.workout_rpe / 10.0::DOUBLE ELSE CAST(a.workout_rpe AS DOUBLE) END AS rpe_value
  FROM activity_store a LEFT JOIN athletes t ON t.athlete_id = a.athlete_id
)
SELECT athlete_id, activity_id, rpe_scale, rpe_value,
       CASE WHEN rpe_value <= 4 THEN 90 WHEN rpe_value <= 6 THEN 100 WHEN rpe_value <= 8 THEN 115 ELSE 130 END / 100.0::DOUBLE AS rpe_multiplier,
       CASE WHEN workout_feel <= 30 THEN 10 WHEN workout_feel >= 70 THEN -10 ELSE 0 END / 100.0::DOUBLE AS feel_adjustment,
       (CASE WHEN rpe_value <= 4 THEN 90 WHEN rpe_value <= 6 THEN 100 WHEN rpe_value <= 8 THEN 115 ELSE 130 END
        + CASE WHEN workout_feel <= 30 THEN 10 WHEN workout_feel >= 70 THEN -10 ELSE 0 END) / 100.0::DOUBLE AS total_multiplier
FROM v
