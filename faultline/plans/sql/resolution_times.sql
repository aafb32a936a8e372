-- Per system: resolved messages and nearest-rank p50/p90 seconds to done.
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
res AS (
  SELECT substr(r.row_key, 3, 2) AS sys_code,
         CAST(floor(date_diff('microsecond', r.ev, d.resolved_at) / 1000000.0) AS BIGINT) AS seconds
  FROM (SELECT row_key, CASE WHEN regexp_full_match(create_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(create_date, '%Y-%m-%d %H:%M:%S') END AS ev FROM rng) r
  JOIN (SELECT row_key, min(updated_at) AS resolved_at FROM status_updates
        WHERE process_status = '2' GROUP BY row_key) d ON r.row_key = d.row_key
  WHERE r.ev IS NOT NULL
)
SELECT sys_code, count(*) AS resolved,
       quantile_disc(seconds, 0.5) AS p50_seconds,
       quantile_disc(seconds, 0.9) AS p90_seconds
FROM res GROUP BY sys_code
