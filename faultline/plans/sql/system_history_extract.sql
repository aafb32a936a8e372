-- Ten days of system 12's messages up to 2026-03-20 12:00:30.
WITH cur AS (
  SELECT row_key, mes_value, create_date, process_status, write_ts
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY row_key
             ORDER BY write_ts DESC NULLS LAST, process_status DESC NULLS LAST,
                      mes_value DESC NULLS LAST, create_date DESC NULLS LAST) AS rn
    FROM err_messages)
  WHERE rn = 1
)
SELECT row_key, mes_value, create_date, process_status FROM cur
WHERE row_key >= '1012' || repeat('0', 9) || '20260310' || repeat('0', 9)
  AND row_key <= '2112' || repeat('9', 9) || '20260320' || repeat('9', 9)
  AND substr(row_key, 3, 2) = '12'
  AND (create_date IS NULL OR create_date BETWEEN '2026-03-10 12:00:00' AND '2026-03-20 12:00:59')
