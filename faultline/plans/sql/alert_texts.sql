-- Recent errors per system with the latest detail of the most frequent type.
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
sel AS (
  SELECT * FROM cur
  WHERE row_key >= '10' || repeat('0', 28) AND row_key < '20' || repeat('9', 28)
    AND (create_date IS NULL OR (create_date >= '2026-03-19 12:00:00' AND create_date <= '2026-03-20 12:00:00'))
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
              THEN json_extract_string(mes_value, '$.errId') END AS id,
         CASE WHEN json_valid(mes_value) AND json_type(mes_value) = 'OBJECT'
              THEN split_part(json_extract_string(mes_value, '$.throwableDesc'), chr(10), 1) END AS detail
  FROM sel
),
errors AS (
  SELECT substr(id, 3, 2) AS sys_code, substr(id, 3, 8) AS code, detail,
         count(*) OVER (PARTITION BY substr(id, 3, 8)) AS n,
         count(*) OVER (PARTITION BY substr(id, 3, 2)) AS total,
         row_number() OVER (PARTITION BY substr(id, 3, 8)
                            ORDER BY create_date DESC NULLS LAST, row_key DESC) AS newest
  FROM dec WHERE reason IS NULL AND id LIKE '2%'
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY sys_code ORDER BY n DESC, code) AS rn
  FROM errors WHERE newest = 1
)
SELECT sys_code, total AS errors, code, n AS code_errors,
       substr(sys_code || ' ' || total || ' ' || code || ' ' || n || coalesce(' ' || detail, ''), 1, 70) AS alert_text
FROM top WHERE rn = 1
