-- Lag per (group, partition) at 2026-03-02 12:00:00 UTC.
WITH pos AS (
  SELECT group_id, partition, committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, partition
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM offset_commits WHERE committed_at <= TIMESTAMPTZ '2026-03-02 12:00:00+00') WHERE rn = 1),
seen AS (SELECT partition, "offset", "timestamp" FROM event_messages
         WHERE "timestamp" <= TIMESTAMPTZ '2026-03-02 12:00:00+00'),
ends AS (SELECT partition, max("offset") + 1 AS end_offset FROM seen GROUP BY partition)
SELECT p.group_id, p.partition, p.committed_offset, e.end_offset,
       CASE WHEN e.end_offset IS NOT NULL THEN greatest(e.end_offset - p.committed_offset, 0) END AS lag_messages,
       (SELECT min(s."timestamp") FROM seen s WHERE s.partition = p.partition
          AND s."offset" >= p.committed_offset) AS oldest_unread
FROM pos p LEFT JOIN ends e ON e.partition = p.partition
