-- Backlog per system by age bucket with the oldest age in days.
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
sel AS (
  SELECT * FROM rng
  WHERE (process_status IS NULL OR process_status = '0')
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
  FROM sel
), kept AS (
  SELECT * FROM dec
  WHERE reason IS NULL AND id IS NOT NULL AND NOT regexp_full_match(id, '[\s\x{3000}]*')
)
SELECT sys_code, bucket, count(*) AS messages,
       max(CASE WHEN bucket IS NOT NULL THEN CAST(floor(date_diff('second', ev, TIMESTAMP '2026-03-20 12:00:30') / 86400.0) AS BIGINT) END) AS oldest_age_days
FROM (
  SELECT substr(id, 3, 2) AS sys_code, ev,
         CASE WHEN ev IS NULL THEN NULL
              WHEN CAST(ev AS DATE) = DATE '2026-03-20' THEN 'today'
              WHEN CAST(ev AS DATE) = DATE '2026-03-19' THEN 'yesterday'
              ELSE 'moreEarly' END AS bucket
  FROM (SELECT *, CASE WHEN regexp_full_match(create_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(create_date, '%Y-%m-%d %H:%M:%S') END AS ev FROM kept))
WHERE ev IS NULL OR ev <= TIMESTAMP '2026-03-20 12:00:30'
GROUP BY 1, 2
