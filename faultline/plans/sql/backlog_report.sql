-- Unprocessed warning/error counts per code, zero-filled for roster systems.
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
),
counts AS (
  SELECT substr(id, 3, w) AS code,
         count(*) FILTER (WHERE id LIKE '1%') AS warn_count,
         count(*) FILTER (WHERE id LIKE '2%') AS error_count
  FROM kept, (VALUES (2), (5), (8)) AS widths(w)
  GROUP BY 1
),
roster AS (
  SELECT DISTINCT sys_code AS code FROM sys_roster WHERE sys_code <> ''
)
SELECT code, warn_count, error_count,
       '2026-03-20 12:00:30' AS created_time, '0' AS process_status
FROM (SELECT * FROM counts
      UNION ALL
      SELECT code, 0, 0 FROM roster WHERE code NOT IN (SELECT code FROM counts))
