-- Key figures per athlete for the five presets as of Wednesday 2025-09-24.
WITH p(preset, start_date, end_date) AS (VALUES
  ('this_week', DATE '2025-09-22', DATE '2025-09-28'), ('last_week', DATE '2025-09-15', DATE '2025-09-21'),
  ('this_month', DATE '2025-09-01', DATE '2025-09-30'), ('last_month', DATE '2025-08-01', DATE '2025-08-31'),
  ('year_to_date', DATE '2025-01-01', DATE '2025-09-24'))
SELECT a.athlete_id, p.preset, p.start_date, p.end_date, count(*) AS sessions,
       coalesce(sum(a.distance_m) / 1000, 0.0) AS total_km, coalesce(sum(a.total_timer_time_s) / 60, 0.0) AS timer_minutes
FROM activity_store a JOIN p ON CAST(a.start_time_gmt AS DATE) BETWEEN p.start_date AND p.end_date
GROUP BY a.athlete_id, p.preset, p.start_date, p.end_date
