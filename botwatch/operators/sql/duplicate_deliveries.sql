-- Payloads delivered at least twice.
SELECT value, count(*) AS copies, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       count(DISTINCT partition) AS partitions
FROM event_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
