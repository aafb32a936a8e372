-- Per handler: messages taken up, done, and seconds from start to done.
WITH ch AS (
  SELECT DISTINCT update_id, row_key, process_status, updated_at, handler FROM status_updates
), start AS (
  SELECT * FROM ch WHERE process_status = '1'
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY updated_at, update_id) = 1
), timed AS (
  SELECT s.row_key, s.handler,
         CAST(floor((epoch_us(min(d.updated_at)) - epoch_us(any_value(s.updated_at))) / 1000000) AS BIGINT) AS seconds
  FROM start s LEFT JOIN ch d ON d.row_key = s.row_key AND d.process_status = '2'
   AND (d.updated_at > s.updated_at OR (d.updated_at = s.updated_at AND d.update_id > s.update_id))
  GROUP BY s.row_key, s.handler
)
SELECT handler, count(*) AS started, count(seconds) AS resolved,
       quantile_disc(seconds, 0.5) AS p50_seconds, quantile_disc(seconds, 0.9) AS p90_seconds
FROM timed GROUP BY handler
