-- Last successful full, incremental and dump backup per server as TODAY, YESTERDAY, a date or NEVER.
WITH kinds(kind, level, yesterday_ok) AS (VALUES ('full', 0, true), ('incremental', 1, false), ('dump', 2, false)),
expected AS (SELECT DISTINCT b.server, k.* FROM backup_catalog b, kinds k),
last AS (
  SELECT server, level, CAST(max(start_time) AS DATE) AS last_date FROM backup_catalog WHERE status = 0 GROUP BY 1, 2
)
SELECT e.server, e.kind, l.last_date,
       CASE WHEN l.last_date IS NULL THEN 'NEVER' WHEN l.last_date = DATE '2024-03-31' THEN 'TODAY'
            WHEN l.last_date = DATE '2024-03-30' THEN 'YESTERDAY' ELSE strftime(l.last_date, '%Y-%m-%d') END AS freshness,
       coalesce(l.last_date = DATE '2024-03-31' OR (e.yesterday_ok AND l.last_date = DATE '2024-03-30'), false) AS ok
FROM expected e LEFT JOIN last l ON e.server = l.server AND e.level = l.level
