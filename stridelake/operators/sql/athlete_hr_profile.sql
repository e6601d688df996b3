-- Heart-rate percentiles per athlete over samples above 0 bpm of stored activities.
WITH s AS (
  SELECT x.athlete_id, x.heart_rate,
         row_number() OVER (PARTITION BY x.athlete_id ORDER BY x.heart_rate) AS pos,
         count(*) OVER (PARTITION BY x.athlete_id) AS n
  FROM sample_store x
  WHERE x.heart_rate > 0
    AND EXISTS (SELECT 1 FROM activity_store a WHERE a.athlete_id = x.athlete_id AND a.activity_id = x.activity_id)
)
SELECT athlete_id, max(n) AS n_hr,
       max(heart_rate) FILTER (WHERE pos = (n * 50 + 99) // 100) AS hr_p50,
       max(heart_rate) FILTER (WHERE pos = (n * 95 + 99) // 100) AS hr_p95,
       max(heart_rate) FILTER (WHERE pos = (n * 99 + 99) // 100) AS hr_p99,
       max(heart_rate) AS hr_max
FROM s GROUP BY athlete_id
