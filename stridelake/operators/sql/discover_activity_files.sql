-- Landed files the activity ingest picks up.
SELECT path, athlete_id, size_bytes, landed_at FROM fit_files
WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.fit'
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
  AND size_bytes > 0
