-- Sample groups whose activity is not stored.
SELECT athlete_id, activity_id, count(*) AS samples, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM sample_store s
WHERE NOT EXISTS (SELECT 1 FROM activity_store a WHERE a.athlete_id = s.athlete_id AND a.activity_id = s.activity_id)
GROUP BY athlete_id, activity_id
