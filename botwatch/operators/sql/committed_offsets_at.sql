-- Position in effect per (group, partition) at 2026-03-02 12:00:00 UTC.
SELECT group_id, partition, committed_offset, committed_at
FROM (
  SELECT group_id, partition, committed_offset, committed_at,
         row_number() OVER (PARTITION BY group_id, partition
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM offset_commits
  WHERE committed_at <= TIMESTAMPTZ '2026-03-02 12:00:00+00'
) WHERE rn = 1
