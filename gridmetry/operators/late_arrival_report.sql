WITH t AS (
  SELECT CAST("timestamp" AS DATE) AS date,
         CAST(epoch_us(received_at) - epoch_us("timestamp") AS DOUBLE) / 3600000000.0 AS delay
  FROM readings)
SELECT date, count(*) AS rows, count(*) FILTER (WHERE delay > 48) AS late_rows,
  CAST(count(*) FILTER (WHERE delay > 48) AS DOUBLE) / count(*) AS late_share,
  max(delay) AS max_delay_hours
FROM t GROUP BY date
