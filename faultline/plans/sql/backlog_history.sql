-- Messages, backlog and work in progress per system at every midnight.
WITH days AS (
  SELECT CAST(d AS TIMESTAMP) AS midnight
  FROM range(TIMESTAMP '2026-03-02', TIMESTAMP '2026-04-02', INTERVAL 1 DAY) t(d)
), stored AS (
  SELECT midnight, row_key, write_ts, process_status,
         row_number() OVER (PARTITION BY midnight, row_key
                            ORDER BY write_ts DESC, process_status DESC NULLS LAST) AS rn
  FROM err_messages JOIN days ON write_ts <= midnight
  WHERE row_key >= '10' || repeat('0', 28) AND row_key < '20' || repeat('9', 28)
), changed AS (
  SELECT midnight, row_key, updated_at, process_status,
         row_number() OVER (PARTITION BY midnight, row_key ORDER BY updated_at DESC, update_id DESC) AS rn
  FROM status_updates JOIN days ON updated_at <= midnight
), applied AS (
  SELECT s.midnight, substr(s.row_key, 3, 2) AS sys_code,
         CASE WHEN c.updated_at > s.write_ts THEN c.process_status ELSE s.process_status END AS status
  FROM stored s LEFT JOIN changed c ON c.rn = 1 AND c.midnight = s.midnight AND c.row_key = s.row_key
  WHERE s.rn = 1
)
SELECT midnight, sys_code, count(*) AS messages,
       count(*) FILTER (WHERE status IS NULL OR status = '0') AS backlog,
       count(*) FILTER (WHERE status = '1') AS in_progress
FROM applied GROUP BY midnight, sys_code
