-- Raw key and payload of the recent window in key order.
WITH cur AS (
  SELECT row_key, mes_value, create_date, process_status, write_ts
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY row_key
             ORDER BY write_ts DESC NULLS LAST, process_status DESC NULLS LAST,
                      mes_value DESC NULLS LAST, create_date DESC NULLS LAST) AS rn
    FROM err_messages)
  WHERE rn = 1
),
rng AS (
  SELECT * FROM cur
  WHERE row_key >= '10' || repeat('0', 28) AND row_key < '20' || repeat('9', 28)
),
sel AS (
  SELECT * FROM rng
  WHERE create_date IS NULL
     OR (create_date >= '2026-03-19 12:00:00' AND create_date <= '2026-03-20 12:00:00')
)
SELECT row_key, mes_value FROM sel ORDER BY row_key
