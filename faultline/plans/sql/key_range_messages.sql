-- Current messages in the report key range.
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
)
SELECT row_key, mes_value, create_date, process_status, write_ts FROM rng
