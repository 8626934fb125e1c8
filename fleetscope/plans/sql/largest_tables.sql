-- Ten largest tables of each server's latest listing, GiB rounded half up to 2 decimals.
WITH latest AS (SELECT server, max(listed_at) AS listed_at FROM file_listings GROUP BY 1),
t AS (
  SELECT f.server, regexp_extract(f.path, '^([^/]+)/', 1) AS schema_name,
         regexp_extract(f.path, '^[^/]+/([^/]+)\.ibd$', 1) AS table_name, max(f.length) AS bytes
  FROM file_listings f JOIN latest l ON f.server = l.server AND f.listed_at = l.listed_at
  WHERE regexp_matches(f.path, '^[^/]+/[^/]+\.ibd$')
    AND regexp_extract(f.path, '^([^/]+)/', 1) NOT IN ('mysql', 'performance_schema', 'sys', 'information_schema')
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY server ORDER BY bytes DESC, schema_name, table_name) AS rank FROM t
)
SELECT server, schema_name, table_name, bytes,
       CAST(round(CAST(bytes AS DECIMAL(38,6)) / 1073741824, 2) AS DECIMAL(12,2)) AS size_gib,
       CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 10
