-- Stored activities started from 2025-09-01 to 2025-09-30, both days included.
SELECT * FROM activity_store WHERE CAST(start_time_gmt AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
