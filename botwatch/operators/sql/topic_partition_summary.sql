-- Offsets, counts and payload statistics per partition.
SELECT partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(DISTINCT value) AS distinct_values
FROM event_messages GROUP BY partition
