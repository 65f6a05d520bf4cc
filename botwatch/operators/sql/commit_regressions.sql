-- Commits smaller than the largest earlier commit of their group and partition.
WITH c AS (SELECT DISTINCT group_id, partition, committed_at, committed_offset FROM offset_commits),
m AS (
  SELECT *, max(committed_offset) OVER (PARTITION BY group_id, partition ORDER BY committed_at, committed_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_max
  FROM c)
SELECT group_id, partition, committed_at, committed_offset, previous_max FROM m
WHERE committed_offset < previous_max
