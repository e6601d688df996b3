-- Speed zone of every sample in km/h, left-closed edges 0,13,16,19,21,30.
SELECT athlete_id, activity_id, record_number, speed, speed * 3.6::DOUBLE AS speed_kmh,
       CASE WHEN speed * 3.6::DOUBLE >= 0 AND speed * 3.6::DOUBLE < 13 THEN 1 WHEN speed * 3.6::DOUBLE >= 13 AND speed * 3.6::DOUBLE < 16 THEN 2 WHEN speed * 3.6::DOUBLE >= 16 AND speed * 3.6::DOUBLE < 19 THEN 3 WHEN speed * 3.6::DOUBLE >= 19 AND speed * 3.6::DOUBLE < 21 THEN 4 WHEN speed * 3.6::DOUBLE >= 21 AND speed * 3.6::DOUBLE < 30 THEN 5 END AS speed_zone,
       CASE (CASE WHEN speed * 3.6::DOUBLE >= 0 AND speed * 3.6::DOUBLE < 13 THEN 1 WHEN speed * 3.6::DOUBLE >= 13 AND speed * 3.6::DOUBLE < 16 THEN 2 WHEN speed * 3.6::DOUBLE >= 16 AND speed * 3.6::DOUBLE < 19 THEN 3 WHEN speed * 3.6::DOUBLE >= 19 AND speed * 3.6::DOUBLE < 21 THEN 4 WHEN speed * 3.6::DOUBLE >= 21 AND speed * 3.6::DOUBLE < 30 THEN 5 END) WHEN 1 THEN 'Z1 - Endurance' WHEN 2 THEN 'Z2 - Marathon' WHEN 3 THEN 'Z3 - Seuil' WHEN 4 THEN 'Z4 - VMA' WHEN 5 THEN 'Z5 - Max' END AS zone_label
FROM sample_store
