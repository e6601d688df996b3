-- Heart-rate zone of every sample, right-closed edges 0,153,173,188,195,204; 0 bpm is zone 1.
SELECT athlete_id, activity_id, record_number, heart_rate,
       CASE WHEN heart_rate >= 0 AND heart_rate <= 153 THEN 1 WHEN heart_rate > 153 AND heart_rate <= 173 THEN 2 WHEN heart_rate > 173 AND heart_rate <= 188 THEN 3 WHEN heart_rate > 188 AND heart_rate <= 195 THEN 4 WHEN heart_rate > 195 AND heart_rate <= 204 THEN 5 END AS hr_zone
FROM sample_store
