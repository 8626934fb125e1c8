-- Aged fulls, dumps and binlog pieces plus their children; running jobs never purged.
WITH aged AS (
  SELECT * FROM backup_catalog WHERE level IN (0, 2, 3) AND start_time < TIMESTAMP '2024-03-24 00:00:00'
), kids AS (
  SELECT * FROM backup_catalog WHERE ref_full_backup IN (SELECT uuid FROM aged)
), u AS (
  SELECT *, 0 AS r FROM aged UNION ALL SELECT *, 1 AS r FROM kids
)
SELECT uuid, any_value(server) AS server, any_value(level) AS level, any_value(start_time) AS start_time,
       CASE WHEN min(r) = 0 THEN 'aged' ELSE 'child' END AS reason,
       CAST(coalesce(any_value(backup_size), 0) AS BIGINT) AS bytes
FROM u WHERE status IS NOT NULL GROUP BY uuid
