-- One current version per row key with its number of stored rows.
SELECT row_key, mes_value, create_date, process_status, write_ts, versions
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY row_key
           ORDER BY write_ts DESC NULLS LAST, process_status DESC NULLS LAST,
                    mes_value DESC NULLS LAST, create_date DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY row_key) AS versions
  FROM err_messages)
WHERE rn = 1
