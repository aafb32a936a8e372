-- A full recount at every midnight; what differs from the recount before.
WITH runs AS (
  SELECT unnest(generate_series(
           (SELECT date_trunc('day', min(write_ts)) FROM err_messages),
           (SELECT date_trunc('day', max(write_ts)) + INTERVAL 1 DAY FROM err_messages), INTERVAL 1 DAY)) AS run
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
  FROM err_messages
  WHERE row_key >= '10' || repeat('0', 28) AND row_key < '20' || repeat('9', 28)
),
seen AS (
  SELECT run, reason, id, create_date, row_number() OVER (
           PARTITION BY run, row_key
           ORDER BY write_ts DESC, process_status DESC NULLS LAST,
                    mes_value DESC NULLS LAST, create_date DESC NULLS LAST) AS rn
  FROM runs JOIN dec ON write_ts <= run
),
kept AS (
  SELECT run, id, date_trunc('hour', CASE WHEN regexp_full_match(create_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(create_date, '%Y-%m-%d %H:%M:%S') END) AS period_start
  FROM seen
  WHERE rn = 1 AND reason IS NULL AND id IS NOT NULL AND NOT regexp_full_match(id, '[\s\x{3000}]*')
),
totals AS (
  SELECT run, period_start, substr(id, 3, w) AS code,
         count(*) FILTER (WHERE id LIKE '1%') AS warns, count(*) FILTER (WHERE id LIKE '2%') AS errors
  FROM kept, (VALUES (2), (5), (8)) AS widths(w)
  WHERE period_start IS NOT NULL
  GROUP BY 1, 2, 3
),
both_runs AS (
  SELECT run, period_start, code, warns, errors FROM totals
  UNION ALL
  SELECT run + INTERVAL 1 DAY, period_start, code, -warns, -errors FROM totals
  WHERE run < (SELECT max(run) FROM runs)
)
SELECT run, period_start, code, CAST(sum(warns) AS BIGINT) AS warn_change, CAST(sum(errors) AS BIGINT) AS error_change
FROM both_runs
GROUP BY 1, 2, 3
HAVING sum(warns) <> 0 OR sum(errors) <> 0
