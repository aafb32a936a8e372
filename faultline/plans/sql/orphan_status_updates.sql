-- Changes naming no stored message.
SELECT DISTINCT update_id, row_key, process_status, updated_at, handler
FROM status_updates
WHERE row_key NOT IN (SELECT row_key FROM err_messages)
