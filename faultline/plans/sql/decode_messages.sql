-- Current messages with a usable payload as typed columns, id parts and group codes.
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
u AS (
  SELECT row_key, create_date, process_status,
       json_extract_string(mes_value, '$.errId') AS err_id,
       json_extract_string(mes_value, '$.sysCode') AS sys_code,
       json_extract_string(mes_value, '$.busiCode') AS busi_code,
       json_extract_string(mes_value, '$.busiDesc') AS busi_desc,
       json_extract_string(mes_value, '$.errCode') AS err_code,
       json_extract_string(mes_value, '$.errDesc') AS err_desc,
       json_extract_string(mes_value, '$.sysErrCode') AS sys_err_code,
       json_extract_string(mes_value, '$.sysErrDesc') AS sys_err_desc,
       json_extract_string(mes_value, '$.throwableDesc') AS throwable_desc,
       json_extract_string(mes_value, '$.createDate') AS payload_create_date,
       json_extract_string(mes_value, '$.errLevel') AS err_level,
       json_extract_string(mes_value, '$.flag') AS flag,
       json_extract_string(mes_value, '$.processStatus') AS payload_process_status
  FROM dec WHERE reason IS NULL
)
SELECT row_key, err_id, sys_code, busi_code, busi_desc, err_code, err_desc, sys_err_code,
       sys_err_desc, throwable_desc, payload_create_date, err_level, flag, payload_process_status,
       create_date, process_status,
       CASE WHEN NOT regexp_full_match(coalesce(err_id, ''), '[\s\x{3000}]*') THEN substr(err_id, 1, 1) END AS level,
       CASE WHEN NOT regexp_full_match(coalesce(err_id, ''), '[\s\x{3000}]*') THEN substr(err_id, 2, 1) END AS id_flag,
       CASE WHEN NOT regexp_full_match(coalesce(err_id, ''), '[\s\x{3000}]*') THEN substr(err_id, 3, 2) END AS id_sys,
       CASE WHEN NOT regexp_full_match(coalesce(err_id, ''), '[\s\x{3000}]*') THEN substr(err_id, 5, 3) END AS id_busi,
       CASE WHEN NOT regexp_full_match(coalesce(err_id, ''), '[\s\x{3000}]*') THEN substr(err_id, 8, 3) END AS id_err,
       CASE WHEN NOT regexp_full_match(coalesce(err_id, ''), '[\s\x{3000}]*') THEN substr(err_id, 11, 3) END AS id_sys_err,
       CASE WHEN NOT regexp_full_match(coalesce(err_id, ''), '[\s\x{3000}]*') THEN substr(err_id, 14) END AS id_stamp,
       CASE WHEN NOT regexp_full_match(coalesce(err_id, ''), '[\s\x{3000}]*') THEN substr(err_id, 3, 2) END AS sys_path,
       CASE WHEN NOT regexp_full_match(coalesce(err_id, ''), '[\s\x{3000}]*') THEN substr(err_id, 3, 5) END AS busi_path,
       CASE WHEN NOT regexp_full_match(coalesce(err_id, ''), '[\s\x{3000}]*') THEN substr(err_id, 3, 8) END AS err_path
FROM u
