-- Report runs appended more than once.
SELECT * FROM (
  SELECT created_time, process_status, count(*) AS rows,
         count(DISTINCT (code, warn_count, error_count)) AS distinct_rows,
         count(*) - count(DISTINCT (code, warn_count, error_count)) AS extra_rows
  FROM count_snapshots GROUP BY 1, 2)
WHERE rows > distinct_rows
