-- One merged session header per decoded file, with its activity id and where it came from.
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
), acc AS (SELECT path, athlete_id, activity_id FROM v WHERE reason IS NULL)
SELECT path, athlete_id, activity_id, id_source, start_time, sport, total_distance, total_elapsed_time, total_timer_time, total_calories, total_ascent, total_descent, avg_heart_rate, max_heart_rate, avg_running_cadence, num_laps, unknown_193, unknown_192 FROM h
