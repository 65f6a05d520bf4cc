-- Commit delay of spark_consumer per partition and commit hour.
WITH c AS (SELECT DISTINCT partition, committed_at, committed_offset - 1 AS "offset"
           FROM offset_commits WHERE group_id = 'spark_consumer')
SELECT c.partition, date_trunc('hour', c.committed_at) AS hour, count(*) AS commits,
       min((epoch_us(c.committed_at) - epoch_us(m."timestamp")) // 1000) AS min_delay_ms,
       max((epoch_us(c.committed_at) - epoch_us(m."timestamp")) // 1000) AS max_delay_ms
FROM c JOIN event_messages m ON m.partition = c.partition AND m."offset" = c."offset"
GROUP BY c.partition, date_trunc('hour', c.committed_at)
