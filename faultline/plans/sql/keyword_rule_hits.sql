-- Messages hit and occurrences per keyword rule and system.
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
texts AS (
  SELECT json_extract_string(mes_value, '$.sysCode') AS sys_code, f.field,
         json_extract_string(mes_value, '$.' || f.field) AS text
  FROM usable, (VALUES ('busiDesc'), ('errDesc'), ('throwableDesc'), ('sysErrDesc')) AS f(field)
), m AS (
  SELECT r.rule_id, t.sys_code, r.category, r.match_kind,
         CASE WHEN r.ignore_case THEN lower(t.text) ELSE t.text END AS tt,
         CASE WHEN r.ignore_case THEN lower(r.pattern) ELSE r.pattern END AS pp
  FROM texts t JOIN keyword_rules r ON t.field = r.field
  WHERE t.text IS NOT NULL
)
SELECT rule_id, sys_code, category, count(*) AS messages_hit,
       sum(CASE WHEN match_kind = 'contains' THEN (length(tt) - length(replace(tt, pp, ''))) // length(pp)
                ELSE 1 END) AS occurrences
FROM m
WHERE (match_kind = 'contains' AND contains(tt, pp))
   OR (match_kind = 'starts_with' AND starts_with(tt, pp))
   OR (match_kind = 'ends_with' AND ends_with(tt, pp))
   OR (match_kind = 'equals' AND tt = pp)
GROUP BY 1, 2, 3
