-- Last change per server, day and payment in log order.
SELECT server, day, payment_id, op, file_seq, pos FROM (
  SELECT *, CAST(ts AS DATE) AS day,
         row_number() OVER (PARTITION BY server, CAST(ts AS DATE), payment_id ORDER BY file_seq DESC, pos DESC) AS rn
  FROM (SELECT DISTINCT * FROM payment_changes)
) WHERE rn = 1
