-- Median and 90th-percentile heart rate per stored activity, by position ceil(q n) of the sorted values.
WITH s AS (
  SELECT x.athlete_id, x.activity_id, x.heart_rate,
         row_number() OVER (PARTITION BY x.athlete_id, x.activity_id ORDER BY x.heart_rate) AS pos,
         count(*) OVER (PARTITION BY x.athlete_id, x.activity_id) AS n
  FROM sample_store x
  WHERE x.heart_rate IS NOT NULL
    AND EXISTS (SELECT 1 FROM activity_store a WHERE a.athlete_id = x.athlete_id AND a.activity_id = x.activity_id)
)
SELECT athlete_id, activity_id, max(n) AS n_hr,
       max(heart_rate) FILTER (WHERE pos = (n * 50 + 99) // 100) AS hr_p50,
       max(heart_rate) FILTER (WHERE pos = (n * 90 + 99) // 100) AS hr_p90,
       max(heart_rate) AS hr_max
FROM s GROUP BY athlete_id, activity_id
