-- Messages done before the cutoff with the day in their row key.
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
dated AS (
  SELECT *,
         CASE WHEN regexp_full_match(substr(row_key, 14, 4), '[0-9]{4}') THEN CAST(substr(row_key, 14, 4) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(substr(row_key, 18, 2), '[0-9]{2}') THEN CAST(substr(row_key, 18, 2) AS INTEGER) END AS month,
         CASE WHEN regexp_full_match(substr(row_key, 20, 2), '[0-9]{2}') THEN CAST(substr(row_key, 20, 2) AS INTEGER) END AS day
  FROM applied WHERE process_status = '2' AND status_time < TIMESTAMP '2026-03-22 00:00:00'
)
SELECT row_key, mes_value, create_date, process_status, status_time, year, month, day,
       CASE WHEN year > 0 THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS event_date
FROM dated
