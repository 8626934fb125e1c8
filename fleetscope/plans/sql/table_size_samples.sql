-- Daily size samples: latest listing per server and day, schema/table.ibd files, whole MiB.
WITH latest AS (
  SELECT server, CAST(listed_at AS DATE) AS d, max(listed_at) AS listed_at FROM file_listings GROUP BY 1, 2
), files AS (
  SELECT DISTINCT f.server, f.listed_at, f.path, f.length
  FROM file_listings f JOIN latest l ON f.server = l.server AND f.listed_at = l.listed_at
  WHERE regexp_matches(f.path, '^[^/]+/[^/]+\.ibd$')
)
SELECT server, CAST(listed_at AS DATE) AS sample_date,
       regexp_extract(path, '^([^/]+)/', 1) AS schema_name,
       regexp_extract(path, '^[^/]+/([^/]+)\.ibd$', 1) AS table_name,
       CAST(max(length) // 1048576 AS DECIMAL(11,2)) AS table_size
FROM files
WHERE regexp_extract(path, '^([^/]+)/', 1) NOT IN ('mysql', 'performance_schema', 'sys', 'information_schema')
GROUP BY 1, 2, 3, 4
