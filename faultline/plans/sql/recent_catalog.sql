-- Business pairs of the recent window with the label of their greatest row key.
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
  WHERE create_date IS NULL
     OR (create_date >= '2026-03-19 12:00:00' AND create_date <= '2026-03-20 12:00:00')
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
SELECT busi_code, busi_desc, sys_code
FROM (SELECT json_extract_string(mes_value, '$.sysCode') AS sys_code,
             json_extract_string(mes_value, '$.busiCode') AS busi_code,
             json_extract_string(mes_value, '$.busiDesc') AS busi_desc,
             row_number() OVER (PARTITION BY json_extract_string(mes_value, '$.sysCode'),
                                             json_extract_string(mes_value, '$.busiCode')
                                ORDER BY row_key DESC) AS rn
      FROM kept)
WHERE rn = 1
