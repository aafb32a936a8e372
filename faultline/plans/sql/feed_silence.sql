-- Present silence of each system and its earlier pauses.
WITH arrivals AS (
  SELECT substr(row_key, 3, 2) AS sys_code, min(write_ts) AS moment
  FROM err_messages GROUP BY row_key
  HAVING min(write_ts) <= TIMESTAMP '2026-03-20 12:00:30'
),
gaps AS (
  SELECT sys_code, moment, epoch_us(moment) - lag(epoch_us(moment)) OVER (PARTITION BY sys_code ORDER BY moment) AS pause,
         epoch_us(TIMESTAMP '2026-03-20 12:00:30') - epoch_us(max(moment) OVER (PARTITION BY sys_code)) AS silence
  FROM arrivals
),
known AS (
  SELECT sys_code, max(moment) AS last_arrival, max(silence) // 1000000 AS silence_seconds, count(pause) AS pauses,
         count(*) FILTER (WHERE pause >= silence) AS longer_pauses, max(pause) // 1000000 AS longest_pause_seconds
  FROM gaps GROUP BY sys_code
)
SELECT coalesce(k.sys_code, r.sys_code) AS sys_code, last_arrival, silence_seconds, coalesce(pauses, 0) AS pauses,
       coalesce(longer_pauses, 0) AS longer_pauses, longest_pause_seconds
FROM known k FULL JOIN (SELECT DISTINCT sys_code FROM sys_roster WHERE sys_code <> '') r ON k.sys_code = r.sys_code
