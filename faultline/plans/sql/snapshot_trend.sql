-- Each code's stored counts next to those of the previous run of its kind.
WITH d AS (
  SELECT DISTINCT code, warn_count, error_count, created_time, process_status FROM count_snapshots
), r AS (
  SELECT CASE WHEN process_status = '0' THEN 'backlog' WHEN process_status IS NULL THEN 'recent' END AS kind,
         substr(created_time, 1, 17) || '00' AS run_minute, code,
         sum(warn_count) AS warn_count, sum(error_count) AS error_count
  FROM d GROUP BY 1, 2, 3
)
SELECT kind, run_minute, code, warn_count, error_count,
       lag(warn_count) OVER (PARTITION BY kind, code ORDER BY run_minute) AS prev_warn,
       lag(error_count) OVER (PARTITION BY kind, code ORDER BY run_minute) AS prev_error
FROM r WHERE kind IS NOT NULL
