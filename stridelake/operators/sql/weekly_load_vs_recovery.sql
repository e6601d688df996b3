-- Weekly stress (2025) next to weekly sleep and recovery means, per athlete-week with either.
WITH counts AS (
  SELECT athlete_id, activity_id, CAST(coalesce(sum(CASE WHEN heart_rate > 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END), 0) AS DOUBLE) / 60 AS ztrimp
  FROM sample_store WHERE heart_rate IS NOT NULL GROUP BY athlete_id, activity_id
), stress AS (
  SELECT a.athlete_id, a.activity_id, CAST(a.start_time_gmt AS DATE) AS activity_date, c.ztrimp,
         (CASE WHEN a.workout_rpe <= 4 THEN 90 WHEN a.workout_rpe <= 6 THEN 100 WHEN a.workout_rpe <= 8 THEN 115 ELSE 130 END
          + CASE WHEN a.workout_feel <= 30 THEN 10 WHEN a.workout_feel >= 70 THEN -10 ELSE 0 END) / 100.0::DOUBLE AS total_multiplier
  FROM activity_store a JOIN counts c ON a.athlete_id = c.athlete_id AND a.activity_id = c.activity_id
  WHERE CAST(a.start_time_gmt AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), wl AS (
  SELECT athlete_id, CAST(date_trunc('week', activity_date) AS DATE) AS week_start, count(*) AS activities_scored,
         sum(ztrimp * total_multiplier) AS weekly_stress
  FROM stress GROUP BY athlete_id, week_start
), wr AS (
  SELECT athlete_id, CAST(date_trunc('week', sleep_id) AS DATE) AS week_start, count(*) AS nights,
         avg(total_sleep_seconds / 3600.0::DOUBLE) AS avg_sleep_hours, avg(avg_overnight_hrv) AS avg_overnight_hrv,
         avg(resting_heart_rate) AS avg_resting_heart_rate
  FROM sleep_store GROUP BY athlete_id, week_start
)
SELECT coalesce(wl.athlete_id, wr.athlete_id) AS athlete_id, coalesce(wl.week_start, wr.week_start) AS week_start,
       coalesce(wl.activities_scored, 0) AS activities_scored, coalesce(wl.weekly_stress, 0.0) AS weekly_stress,
       coalesce(wr.nights, 0) AS nights, wr.avg_sleep_hours, wr.avg_overnight_hrv, wr.avg_resting_heart_rate
FROM wl FULL OUTER JOIN wr ON wl.athlete_id = wr.athlete_id AND wl.week_start = wr.week_start
