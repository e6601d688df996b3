-- Sample counts against timer time per stored activity with samples.
WITH s AS (
  SELECT athlete_id, activity_id, count(*) AS samples, count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps,
         CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) AS span_seconds
  FROM sample_store GROUP BY athlete_id, activity_id
)
SELECT a.athlete_id, a.activity_id, s.samples, s.null_timestamps, s.span_seconds, a.total_timer_time_s,
       CASE WHEN a.total_timer_time_s > 0 THEN s.samples / a.total_timer_time_s END AS samples_per_second,
       s.samples / 60.0::DOUBLE AS counted_minutes
FROM activity_store a JOIN s ON a.athlete_id = s.athlete_id AND a.activity_id = s.activity_id
