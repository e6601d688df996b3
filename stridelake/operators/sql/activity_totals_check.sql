-- Session totals next to sample maxima, per stored activity with samples.
WITH s AS (
  SELECT athlete_id, activity_id, count(*) AS samples, max(distance) AS sample_max_distance, max(heart_rate) AS sample_max_hr
  FROM sample_store GROUP BY athlete_id, activity_id
)
SELECT a.athlete_id, a.activity_id, s.samples, a.distance_m, a.max_hr, s.sample_max_distance,
       a.distance_m - s.sample_max_distance AS distance_gap_m, s.sample_max_hr, a.max_hr - s.sample_max_hr AS max_hr_gap
FROM activity_store a JOIN s ON a.athlete_id = s.athlete_id AND a.activity_id = s.activity_id
