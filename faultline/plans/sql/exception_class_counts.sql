-- Messages per system and exception class.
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
  FROM cur
), kept AS (
  SELECT * FROM dec
  WHERE reason IS NULL AND id IS NOT NULL AND NOT regexp_full_match(id, '[\s\x{3000}]*')
),
usable AS (SELECT * FROM dec WHERE reason IS NULL)
SELECT sys_code,
       regexp_replace(split_part(split_part(t, chr(10), 1), ':', 1), '^[ \t]+|[ \t]+$', '', 'g') AS exception_class,
       count(*) AS messages
FROM (SELECT json_extract_string(mes_value, '$.sysCode') AS sys_code,
             json_extract_string(mes_value, '$.throwableDesc') AS t FROM usable)
WHERE t IS NOT NULL GROUP BY 1, 2
