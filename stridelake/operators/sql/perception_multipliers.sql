-- RPE multiplier, feel adjustment and total multiplier of every stored activity.
SELECT athlete_id, activity_id, workout_rpe, workout_feel,
       CASE WHEN workout_rpe <= 4 THEN 90 WHEN workout_rpe <= 6 THEN 100 WHEN workout_rpe <= 8 THEN 115 ELSE 130 END / 100.0::DOUBLE AS rpe_multiplier,
       CASE WHEN workout_feel <= 30 THEN 10 WHEN workout_feel >= 70 THEN -10 ELSE 0 END / 100.0::DOUBLE AS feel_adjustment,
       (CASE WHEN workout_rpe <= 4 THEN 90 WHEN workout_rpe <= 6 THEN 100 WHEN workout_rpe <= 8 THEN 115 ELSE 130 END
        + CASE WHEN workout_feel <= 30 THEN 10 WHEN workout_feel >= 70 THEN -10 ELSE 0 END) / 100.0::DOUBLE AS total_multiplier
FROM activity_store
