-- The status of each message after every version and change, runs of one status joined.
WITH moments AS (
  SELECT row_key, write_ts AS moment FROM err_messages
  UNION
  SELECT u.row_key, updated_at FROM status_updates u
  JOIN (SELECT row_key, min(write_ts) AS first FROM err_messages GROUP BY row_key) m
    ON u.row_key = m.row_key AND updated_at > first
),
stored AS (
  SELECT t.row_key, t.moment, m.write_ts, m.process_status, row_number() OVER (
           PARTITION BY t.row_key, t.moment ORDER BY m.write_ts DESC, m.process_status DESC NULLS LAST) AS rn
  FROM moments t JOIN err_messages m ON m.row_key = t.row_key AND m.write_ts <= t.moment
),
changed AS (
  SELECT t.row_key, t.moment, u.updated_at, u.process_status, row_number() OVER (
           PARTITION BY t.row_key, t.moment ORDER BY u.updated_at DESC, u.update_id DESC) AS rn
  FROM moments t JOIN status_updates u ON u.row_key = t.row_key AND u.updated_at <= t.moment
),
states AS (
  SELECT s.row_key, s.moment,
         CASE WHEN c.updated_at > s.write_ts THEN c.process_status ELSE s.process_status END AS process_status
  FROM stored s LEFT JOIN changed c ON c.row_key = s.row_key AND c.moment = s.moment AND c.rn = 1
  WHERE s.rn = 1
),
begun AS (
  SELECT *, lag(process_status) OVER w AS before, row_number() OVER w AS n
  FROM states WINDOW w AS (PARTITION BY row_key ORDER BY moment)
)
SELECT row_key, moment AS valid_from, lead(moment) OVER (PARTITION BY row_key ORDER BY moment) AS valid_to, process_status
FROM begun WHERE n = 1 OR process_status IS DISTINCT FROM before
