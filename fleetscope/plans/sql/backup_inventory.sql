-- Catalog report: level name, D+HH:MM:SS duration, MiB, filter flags, outcome.
SELECT uuid, server,
       CASE level WHEN 0 THEN 'full' WHEN 1 THEN 'incremental' WHEN 2 THEN 'dump' WHEN 3 THEN 'binlog' END AS level_name,
       start_time,
       CASE WHEN end_time IS NOT NULL THEN
         printf('%d+%02d:%02d:%02d', s // 86400, (s % 86400) // 3600, (s % 3600) // 60, s % 60) END AS duration,
       CAST(round(CAST(backup_size AS DECIMAL(38,6)) / 1048576, 2) AS DECIMAL(20,2)) AS size_mib,
       coalesce(compressor IS NOT NULL AND compressor <> 'cat', false) AS compressed,
       coalesce(encryptor IS NOT NULL AND encryptor <> 'cat', false) AS encrypted,
       CASE WHEN status IS NULL THEN 'running' WHEN status = 0 THEN 'succeeded' ELSE 'failed' END AS outcome
FROM (SELECT *, CAST(epoch(end_time) - epoch(start_time) AS BIGINT) AS s FROM backup_catalog)
