-- Messages from the first offset per partition arriving at or after 2026-03-02 12:00:00 UTC.
WITH s AS (SELECT partition, min("offset") AS start_offset FROM event_messages
           WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 12:00:00+00' GROUP BY partition)
SELECT m.partition, m."offset", m."timestamp", m.value
FROM event_messages m JOIN s ON s.partition = m.partition
WHERE m."offset" >= s.start_offset
