-- Stored rows, distinct rows and distinct keys per system.
WITH d AS (
  SELECT row_key, count(*) AS stored, 1 AS one FROM err_messages
  GROUP BY row_key, mes_value, create_date, process_status, write_ts
)
SELECT substr(row_key, 3, 2) AS sys_code, sum(stored) AS stored_rows, count(*) AS distinct_rows,
       count(DISTINCT row_key) AS distinct_keys, sum(stored) - count(*) AS replays,
       count(*) - count(DISTINCT row_key) AS extra_versions
FROM d GROUP BY 1
