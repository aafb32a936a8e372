-- Error sessions per system with gaps of at most five minutes and 20+ errors.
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
dec AS (
  SELECT *,
         CASE WHEN mes_value IS NULL THEN 'missing_payload'
              WHEN NOT json_valid(mes_value) THEN 'not_json'
              WHEN json_type(mes_value) <> 'OBJECT' THEN 'not_object'
              WHEN NOT regexp_full_match(coalesce(json_extract_string(mes_value, '$.errId'), ''), '[\s\x{3000}]*')
                   AND length(json_extract_string(mes_value, '$.errId')) < 13 THEN 'short_id'
         END AS reason,
         CASE WHEN json_valid(mes_value) AND json_type(mes_value) = 'OBJECT'
              THEN json_extract_string(mes_value, '$.errId') END AS id
  FROM rng
), kept AS (
  SELECT * FROM dec
  WHERE reason IS NULL AND id IS NOT NULL AND NOT regexp_full_match(id, '[\s\x{3000}]*')
),
err AS (
  SELECT substr(id, 3, 2) AS sys_code, CASE WHEN regexp_full_match(create_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(create_date, '%Y-%m-%d %H:%M:%S') END AS ev FROM kept WHERE id LIKE '2%'
),
s AS (
  SELECT sys_code, ev,
         CASE WHEN lag(ev) OVER (PARTITION BY sys_code ORDER BY ev) IS NULL
                OR date_diff('second', lag(ev) OVER (PARTITION BY sys_code ORDER BY ev), ev) > 300
              THEN 1 ELSE 0 END AS new_session
  FROM err WHERE ev IS NOT NULL
), g AS (
  SELECT sys_code, ev, sum(new_session) OVER (PARTITION BY sys_code ORDER BY ev
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
)
SELECT sys_code, min(ev) AS session_start, max(ev) + INTERVAL 5 MINUTE AS session_end, count(*) AS errors
FROM g GROUP BY sys_code, sid HAVING count(*) >= 20
