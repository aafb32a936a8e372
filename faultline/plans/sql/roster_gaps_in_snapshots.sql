-- Roster systems missing from stored backlog runs.
WITH stored AS (
  SELECT substr(created_time, 1, 16) AS run_minute, code, warn_count, error_count
  FROM (SELECT * FROM count_snapshots UNION ALL SELECT * FROM count_archive) WHERE process_status = '0'
), roster AS (SELECT DISTINCT sys_code FROM sys_roster WHERE sys_code <> '')
, grid AS (
  SELECT r.run_minute, s.sys_code, count(t.code) AS n,
         count(t.code) FILTER (WHERE t.warn_count = 0 AND t.error_count = 0) AS zeros
  FROM (SELECT DISTINCT run_minute FROM stored) r CROSS JOIN roster s
  LEFT JOIN stored t ON t.run_minute = r.run_minute AND t.code = s.sys_code
  GROUP BY r.run_minute, s.sys_code
), totals AS (
  SELECT *, count(*) FILTER (WHERE n = 0) OVER (PARTITION BY run_minute) AS missing_systems,
         count(*) FILTER (WHERE zeros > 0) OVER (PARTITION BY run_minute) AS zero_systems
  FROM grid
)
SELECT run_minute, sys_code, missing_systems, zero_systems FROM totals WHERE n = 0
