-- Files of one ingest run by source and outcome.
WITH m AS (SELECT DISTINCT * FROM fit_messages),
h0 AS (
  SELECT path, min(athlete_id) AS athlete_id,
    arg_max_null(start_time, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'start_time')) AS start_time,
    arg_max_null(sport, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'sport')) AS sport,
    arg_max_null(total_distance, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'total_distance')) AS total_distance,
    arg_max_null(total_elapsed_time, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'total_elapsed_time')) AS total_elapsed_time,
    arg_max_null(total_timer_time, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'total_timer_time')) AS total_timer_time,
    arg_max_null(total_calories, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'total_calories')) AS total_calories,
    arg_max_null(total_ascent, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'total_ascent')) AS total_ascent,
    arg_max_null(total_descent, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'total_descent')) AS total_descent,
    arg_max_null(avg_heart_rate, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'avg_heart_rate')) AS avg_heart_rate,
    arg_max_null(max_heart_rate, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'max_heart_rate')) AS max_heart_rate,
    arg_max_null(avg_running_cadence, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'avg_running_cadence')) AS avg_running_cadence,
    arg_max_null(num_laps, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'num_laps')) AS num_laps,
    arg_max_null(unknown_193, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'unknown_193')) AS unknown_193,
    arg_max_null(unknown_192, msg_seq) FILTER (WHERE kind = 'session' AND list_contains(present, 'unknown_192')) AS unknown_192,
    arg_min_null(start_time, msg_seq) FILTER (WHERE kind = 'lap') AS lap_start,
    bool_or(error IS NOT NULL) AS has_error
  FROM m GROUP BY path
), h AS (
  SELECT *, coalesce(CAST(strftime(start_time, '%Y%m%d%H%M%S') AS BIGINT), CAST(strftime(lap_start, '%Y%m%d%H%M%S') AS BIGINT)) AS activity_id,
         CASE WHEN start_time IS NOT NULL THEN 'session' WHEN lap_start IS NOT NULL THEN 'lap' END AS id_source
  FROM h0
), rep AS (
  SELECT DISTINCT path FROM m WHERE kind = 'record' AND timestamp IS NOT NULL GROUP BY path, timestamp HAVING count(*) > 1
), v AS (
  SELECT h.path, h.athlete_id, h.activity_id,
         CASE WHEN h.has_error THEN 'decode_error' WHEN h.activity_id IS NULL THEN 'no_id'
              WHEN h.path IN (SELECT path FROM rep) THEN 'repeated_timestamp' END AS reason
  FROM h
), acc AS (SELECT path, athlete_id, activity_id FROM v WHERE reason IS NULL), picked AS (SELECT path FROM fit_files
WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.fit'
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
  AND size_bytes > 0),
dd AS (
  SELECT acc.path, acc.athlete_id, acc.activity_id,
         EXISTS (SELECT 1 FROM activity_store s WHERE s.athlete_id = acc.athlete_id AND s.activity_id = acc.activity_id) AS stored,
         min(acc.path) OVER (PARTITION BY acc.athlete_id, acc.activity_id) AS first_path
  FROM acc WHERE acc.path IN (SELECT path FROM picked)
)
, act AS (
  SELECT p.path, CASE WHEN dd.path IS NULL THEN 'rejected' WHEN NOT dd.stored AND dd.path = dd.first_path THEN 'imported' ELSE 'duplicate' END AS status
  FROM picked p LEFT JOIN dd ON p.path = dd.path
), docs AS (
  SELECT DISTINCT ON (path) path, athlete_id, body FROM sleep_files
  WHERE starts_with(regexp_extract(path, '([^/]*)$', 1), 'sleep_') AND regexp_extract(path, '([^/]*)$', 1) LIKE '%.json'
), c AS (
  SELECT path, athlete_id, body,
         CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
              WHEN json_type(body, '$.dailySleepDTO') IS DISTINCT FROM 'OBJECT' OR len(json_keys(body, '$.dailySleepDTO')) = 0 THEN 'no_sleep_dto'
              WHEN json_type(body, '$.dailySleepDTO.calendarDate') IS DISTINCT FROM 'VARCHAR'
                   OR NOT regexp_full_match(json_extract_string(body, '$.dailySleepDTO.calendarDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR try_cast(json_extract_string(body, '$.dailySleepDTO.calendarDate') AS DATE) IS NULL THEN 'no_calendar_date'
         END AS reason
  FROM docs
), n AS (
  SELECT path, athlete_id,
         CAST(json_extract_string(body, '$.dailySleepDTO.calendarDate') AS DATE) AS sleep_id,
         try_cast(json_extract(body, '$.dailySleepDTO.sleepTimeSeconds') AS INTEGER) AS total_sleep_seconds,
         try_cast(json_extract(body, '$.dailySleepDTO.deepSleepSeconds') AS INTEGER) AS deep_sleep_seconds,
         try_cast(json_extract(body, '$.dailySleepDTO.lightSleepSeconds') AS INTEGER) AS light_sleep_seconds,
         try_cast(json_extract(body, '$.dailySleepDTO.remSleepSeconds') AS INTEGER) AS rem_sleep_seconds,
         try_cast(json_extract(body, '$.dailySleepDTO.awakeSleepSeconds') AS INTEGER) AS awake_sleep_seconds,
         try_cast(json_extract(body, '$.dailySleepDTO.avgSleepStress') AS DOUBLE) AS avg_sleep_stress,
         try_cast(json_extract(body, '$.dailySleepDTO.sleepScores.overall.value') AS INTEGER) AS overall_score,
         try_cast(json_extract(body, '$.avgOvernightHrv') AS DOUBLE) AS avg_overnight_hrv,
         try_cast(json_extract(body, '$.restingHeartRate') AS INTEGER) AS resting_heart_rate
  FROM c WHERE reason IS NULL
), cand AS (
  SELECT * FROM n WHERE NOT EXISTS (SELECT 1 FROM sleep_store s WHERE s.athlete_id = n.athlete_id AND s.sleep_id = n.sleep_id)
), won AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY athlete_id, sleep_id ORDER BY path) AS k FROM cand) WHERE k = 1
)
, slp AS (
  SELECT c.path, CASE WHEN c.reason IS NOT NULL THEN 'rejected' WHEN c.path IN (SELECT path FROM won) THEN 'imported' ELSE 'duplicate' END AS status FROM c
), outcomes AS (
  SELECT 'activity' AS source, status FROM act UNION ALL SELECT 'sleep' AS source, status FROM slp
)
SELECT g.source, g.status, count(o.status) AS files
FROM (SELECT * FROM (VALUES ('activity'), ('sleep')) s(source), (VALUES ('imported'), ('duplicate'), ('rejected')) t(status)) g
LEFT JOIN outcomes o ON o.source = g.source AND o.status = g.status
GROUP BY g.source, g.status
