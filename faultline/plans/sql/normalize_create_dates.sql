-- Payload creation times parsed by the first matching layout.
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
usable AS (SELECT * FROM dec WHERE reason IS NULL),
p AS (
  SELECT row_key, coalesce(
    CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try(make_timestamp(CAST(substr(d, 1, 4) AS INTEGER), CAST(substr(d, 6, 2) AS INTEGER), CAST(substr(d, 9, 2) AS INTEGER), CAST(substr(d, 12, 2) AS INTEGER), CAST(substr(d, 15, 2) AS INTEGER), CAST(substr(d, 18, 2) AS INTEGER))) END,
    CASE WHEN regexp_full_match(d, '\d{14}') THEN try(make_timestamp(CAST(substr(d, 1, 4) AS INTEGER), CAST(substr(d, 5, 2) AS INTEGER), CAST(substr(d, 7, 2) AS INTEGER), CAST(substr(d, 9, 2) AS INTEGER), CAST(substr(d, 11, 2) AS INTEGER), CAST(substr(d, 13, 2) AS INTEGER))) END,
    CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{1,2}') THEN try(make_timestamp(CAST(substr(d, 1, 4) AS INTEGER), CAST(substr(d, 6, 2) AS INTEGER), CAST(substr(d, 9, 2) AS INTEGER), CAST(split_part(substr(d, 12), ':', 1) AS INTEGER), CAST(split_part(substr(d, 12), ':', 2) AS INTEGER), 0)) END,
    CASE WHEN regexp_full_match(d, '\d{4}/\d{2}/\d{2}') THEN try(make_timestamp(CAST(substr(d, 1, 4) AS INTEGER), CAST(substr(d, 6, 2) AS INTEGER), CAST(substr(d, 9, 2) AS INTEGER), 0, 0, 0)) END,
    CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try(make_timestamp(CAST(substr(d, 1, 4) AS INTEGER), CAST(substr(d, 6, 2) AS INTEGER), CAST(substr(d, 9, 2) AS INTEGER), 0, 0, 0)) END,
    CASE WHEN regexp_full_match(d, '\d{8}') THEN try(make_timestamp(CAST(substr(d, 1, 4) AS INTEGER), CAST(substr(d, 5, 2) AS INTEGER), CAST(substr(d, 7, 2) AS INTEGER), 0, 0, 0)) END) AS create_ts
  FROM (SELECT row_key, json_extract_string(mes_value, '$.createDate') AS d FROM usable)
)
SELECT row_key, create_ts, strftime(create_ts, '%Y-%m-%d %H:%M:%S') AS create_text,
       create_ts IS NOT NULL AS valid
FROM p
