-- In-range messages per system by workflow state after the change log.
WITH cur AS (
  SELECT row_key, mes_value, create_date, process_status, write_ts
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY row_key
             ORDER BY write_ts DESC NULLS LAST, process_status DESC NULLS LAST,
                      mes_value DESC NULLS LAST, create_date DESC NULLS LAST) AS rn
    FROM err_messages)
  WHERE rn = 1
),
rng AS (
  SELECT * FROM cur
  WHERE row_key >= '10' || repeat('0', 28) AND row_key < '20' || repeat('9', 28)
),
latest AS (
  SELECT row_key, process_status AS new_status, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY row_key
                                     ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM status_updates)
  WHERE rn = 1
),
applied AS (
  SELECT c.row_key, c.mes_value, c.create_date,
         CASE WHEN l.updated_at > c.write_ts THEN l.new_status ELSE c.process_status END AS process_status,
         CASE WHEN l.updated_at > c.write_ts THEN l.updated_at ELSE c.write_ts END AS status_time
  FROM rng c LEFT JOIN latest l ON c.row_key = l.row_key
)
SELECT substr(row_key, 3, 2) AS sys_code,
       count(*) FILTER (WHERE process_status = '0') AS unprocessed,
       count(*) FILTER (WHERE process_status = '1') AS in_progress,
       count(*) FILTER (WHERE process_status = '2') AS done,
       count(*) FILTER (WHERE process_status IS NULL) AS missing,
       count(*) FILTER (WHERE process_status NOT IN ('0', '1', '2')) AS other,
       count(*) AS total
FROM applied GROUP BY 1
