-- Every landing line as a message value.
SELECT CAST(NULL AS BLOB) AS key, encode(value) AS value, 'incoming-events' AS topic FROM event_log_files
