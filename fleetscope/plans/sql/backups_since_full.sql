-- Per server, runs from the newest back to and including the latest finished full backup.
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY server ORDER BY start_time DESC, uuid DESC) AS INTEGER) AS rank
  FROM backup_catalog
), stop AS (
  SELECT server, min(rank) AS stop_rank FROM r
  WHERE level = 0 AND status = 0 AND end_time IS NOT NULL GROUP BY server
)
SELECT r.server, uuid, rank, start_time, level, status
FROM r LEFT JOIN stop USING (server)
WHERE stop.stop_rank IS NULL OR rank <= stop.stop_rank
