-- Payments at 2024-03-15 12:00: per server stop at the first change at or past the target.
WITH ch AS (SELECT DISTINCT * FROM payment_changes),
stop AS (
  SELECT server, min(file_seq * 10000000000 + pos) AS stop_at FROM ch
  WHERE ts >= TIMESTAMP '2024-03-15 12:00:00' GROUP BY server
), kept AS (
  SELECT ch.* FROM ch LEFT JOIN stop USING (server)
  WHERE stop.stop_at IS NULL OR ch.file_seq * 10000000000 + ch.pos < stop.stop_at
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY server DESC, file_seq DESC, pos DESC) AS rn
                 FROM kept) WHERE rn = 1
)
SELECT payment_id, server, account_code, merchant_id, attempts, channel_no, created_at, amount, currency, status, note
FROM payments WHERE payment_id NOT IN (SELECT payment_id FROM last)
UNION ALL
SELECT payment_id, server, account_code, merchant_id, attempts, channel_no, created_at, amount, currency, status, note
FROM last WHERE op <> 'delete'
