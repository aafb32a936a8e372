-- Changes per handler and day.
WITH ch AS (SELECT DISTINCT * FROM status_updates)
SELECT handler, CAST(updated_at AS DATE) AS day, count(*) AS changes,
       count(DISTINCT row_key) AS messages,
       count(*) FILTER (WHERE process_status = '2') AS done_changes
FROM ch GROUP BY 1, 2
