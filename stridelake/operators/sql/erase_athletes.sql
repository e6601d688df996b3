WITH rows_of AS (
    SELECT 'athletes' AS table_name, athlete_id FROM athletes
    UNION ALL SELECT 'fit_files', athlete_id FROM fit_files
    UNION ALL SELECT 'fit_messages', athlete_id FROM fit_messages
    UNION ALL SELECT 'activity_store', athlete_id FROM activity_store
    UNION ALL SELECT 'sample_store', athlete_id FROM sample_store
    UNION ALL SELECT 'sleep_files', athlete_id FROM sleep_files
    UNION ALL SELECT 'sleep_store', athlete_id FROM sleep_store
)
SELECT table_name,
       count(*) FILTER (WHERE athlete_id = 40999999001) AS rows_erased,
       count(*) FILTER (WHERE athlete_id IS DISTINCT FROM 40999999001) AS rows_kept
FROM rows_of
GROUP BY table_name
