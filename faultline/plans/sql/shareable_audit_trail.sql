-- The change log in order, with all but the first character of handlers masked.
WITH changes AS (SELECT DISTINCT * FROM status_updates)
SELECT update_id, row_key, CAST(row_number() OVER w AS INTEGER) AS step,
       lag(process_status) OVER w AS previous_status, process_status, updated_at,
       substr(handler, 1, 1) || repeat('*', greatest(length(handler) - 1, 0)) AS handler_masked
FROM changes WINDOW w AS (PARTITION BY row_key ORDER BY updated_at, update_id)
