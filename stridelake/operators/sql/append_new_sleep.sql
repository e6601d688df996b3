-- Nights a run appends: one per key not stored, from the smallest path.
WITH docs AS (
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
SELECT athlete_id, sleep_id, total_sleep_seconds, deep_sleep_seconds, light_sleep_seconds, rem_sleep_seconds, awake_sleep_seconds, avg_sleep_stress, overall_score, avg_overnight_hrv, resting_heart_rate, path AS source_path FROM won
