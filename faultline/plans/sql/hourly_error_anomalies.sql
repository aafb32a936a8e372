-- Clock hours with errors above the system's mean + 3 population deviations.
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
h AS (
  SELECT sys_code, date_trunc('hour', ev) AS hour_start, count(*) AS errors
  FROM err WHERE ev IS NOT NULL GROUP BY 1, 2
), span AS (
  SELECT sys_code, range AS hour_start
  FROM (SELECT sys_code, min(hour_start) AS a, max(hour_start) AS b FROM h GROUP BY 1),
       range(a, b + INTERVAL 1 HOUR, INTERVAL 1 HOUR)
), filled AS (
  SELECT s.sys_code, s.hour_start, coalesce(h.errors, 0) AS errors
  FROM span s LEFT JOIN h ON s.sys_code = h.sys_code AND s.hour_start = h.hour_start
), stats AS (
  SELECT sys_code, avg(errors) AS mean, stddev_pop(errors) AS std FROM filled GROUP BY 1
)
SELECT h.sys_code, h.hour_start, h.errors, st.mean, st.std
FROM h JOIN stats st ON h.sys_code = st.sys_code
WHERE h.errors > st.mean + 3 * st.std
