-- Messages re-read by spark_consumer restarted at 2026-03-02 12:00:00 UTC.
WITH pos AS (
  SELECT partition, committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY partition ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM offset_commits WHERE group_id = 'spark_consumer'
      AND committed_at <= TIMESTAMPTZ '2026-03-02 12:00:00+00') WHERE rn = 1)
SELECT m.partition, m."offset", m."timestamp"
FROM event_messages m LEFT JOIN pos p ON p.partition = m.partition
WHERE m."timestamp" < TIMESTAMPTZ '2026-03-02 12:00:00+00'
  AND (p.committed_offset IS NULL OR m."offset" >= p.committed_offset)
