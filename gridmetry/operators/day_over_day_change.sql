WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
),
dd AS (SELECT d AS date, round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS t FROM clean GROUP BY d),
w AS (SELECT date, t, lag(t) OVER (ORDER BY date) AS p FROM dd)
SELECT date, CAST(t AS DOUBLE) AS total_kwh, CAST(p AS DOUBLE) AS prev_total_kwh, CAST(t - p AS DOUBLE) AS change_kwh
FROM w
