-- How late messages reach the store, per system.
WITH first AS (
  SELECT row_key, write_ts, CASE WHEN regexp_full_match(create_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(create_date, '%Y-%m-%d %H:%M:%S') END AS ev
  FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY write_ts, create_date NULLS FIRST) AS rn
        FROM err_messages) WHERE rn = 1
), l AS (
  SELECT substr(row_key, 3, 2) AS sys_code,
         CAST(floor(date_diff('microsecond', ev, write_ts) / 1000000.0) AS BIGINT) AS lateness
  FROM first WHERE ev IS NOT NULL
)
SELECT sys_code, count(*) AS messages, count(*) FILTER (WHERE lateness > 600) AS late_10m,
       count(*) FILTER (WHERE lateness > 86400) AS late_1d, max(lateness) AS max_lateness_seconds
FROM l GROUP BY 1
