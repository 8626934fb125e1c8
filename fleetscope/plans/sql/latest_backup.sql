-- Newest successful full backup per server among mariabackup and xtrabackup.
SELECT server, uuid, start_time, bulocation, binlog_file, binlog_position FROM (
  SELECT *, row_number() OVER (PARTITION BY server ORDER BY start_time DESC, uuid DESC) AS rn
  FROM backup_catalog WHERE status = 0 AND level = 0 AND backup_tool IN ('mariabackup', 'xtrabackup')
) WHERE rn = 1
