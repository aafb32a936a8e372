-- Each business's share of its system's messages.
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
)
SELECT substr(id, 3, 2) AS sys_code, substr(id, 3, 5) AS busi_path, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY substr(id, 3, 2)) AS share
FROM kept GROUP BY 1, 2
