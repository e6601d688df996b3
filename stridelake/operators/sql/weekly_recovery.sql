-- Weekly sleep and recovery means per athlete.
SELECT athlete_id, CAST(date_trunc('week', sleep_id) AS DATE) AS week_start, count(*) AS nights,
       avg(total_sleep_seconds / 3600.0::DOUBLE) AS avg_sleep_hours, avg(avg_overnight_hrv) AS avg_overnight_hrv,
       avg(resting_heart_rate) AS avg_resting_heart_rate, avg(overall_score) AS avg_overall_score
FROM sleep_store GROUP BY athlete_id, week_start
