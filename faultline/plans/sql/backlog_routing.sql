-- Waiting messages per error type and who closed most of that type.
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
  FROM cur c LEFT JOIN latest l ON c.row_key = l.row_key
)
,
waiting AS (
  SELECT substr(row_key, 3, 8) AS code, count(*) AS waiting FROM applied
  WHERE row_key >= '10' || repeat('0', 28) AND row_key < '20' || repeat('9', 28)
    AND (process_status IS NULL OR process_status = '0')
  GROUP BY 1
),
closed AS (
  SELECT substr(row_key, 3, 8) AS code, handler, count(DISTINCT row_key) AS closed
  FROM status_updates WHERE process_status = '2' AND handler IS NOT NULL GROUP BY 1, 2
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY closed DESC, handler) AS rn FROM closed
)
SELECT w.code, waiting, handler, coalesce(closed, 0) AS closed
FROM waiting w LEFT JOIN best b ON w.code = b.code AND rn = 1
