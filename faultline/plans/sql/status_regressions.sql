-- Messages set back to waiting or in progress after being done.
WITH ch AS (
  SELECT DISTINCT update_id, row_key, process_status, updated_at FROM status_updates
  WHERE process_status IS NOT NULL
), done AS (
  SELECT row_key, updated_at AS done_at, update_id AS done_id
  FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY updated_at, update_id) AS rn
        FROM ch WHERE process_status = '2') WHERE rn = 1
), reopen AS (
  SELECT ch.row_key, d.done_at, ch.updated_at AS reopened_at, ch.process_status AS reopen_status,
         row_number() OVER (PARTITION BY ch.row_key ORDER BY ch.updated_at, ch.update_id) AS rn
  FROM ch JOIN done d ON ch.row_key = d.row_key
  WHERE ch.process_status IN ('0', '1')
    AND (ch.updated_at > d.done_at OR (ch.updated_at = d.done_at AND ch.update_id > d.done_id))
)
SELECT row_key, done_at, reopened_at, reopen_status FROM reopen WHERE rn = 1
