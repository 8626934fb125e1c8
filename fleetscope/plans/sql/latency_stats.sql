-- Per probe run: complete periods of 10 requests and an overall row.
WITH r AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY probe_id ORDER BY request_no) - 1) // 10 AS INTEGER) AS period
  FROM (SELECT DISTINCT * FROM io_probes) WHERE micros IS NOT NULL
), g AS (
  SELECT probe_id, any_value(server) AS server, any_value(device) AS device, period, count(*) AS count,
         sum(micros) AS total_us, sum(bytes) AS b, min(micros) AS min_us, max(micros) AS max_us,
         stddev_pop(micros) AS stddev_us
  FROM r GROUP BY GROUPING SETS ((probe_id, period), (probe_id))
)
SELECT probe_id, server, device, period, count, CAST(total_us AS BIGINT) AS total_us,
       1e6 * count / total_us AS iops, 1e6 * b / total_us AS bytes_per_s, min_us,
       total_us / count AS mean_us, max_us, stddev_us
FROM g WHERE period IS NULL OR count = 10
