WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
),
rd AS (SELECT d AS date, region, round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS t
       FROM clean GROUP BY d, region),
totals AS (SELECT date, CAST(sum(t) AS DOUBLE) AS total_consumption_kwh FROM rd GROUP BY date)
SELECT date, total_consumption_kwh FROM totals
