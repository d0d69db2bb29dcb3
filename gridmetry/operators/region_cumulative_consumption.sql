WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
),
rd AS (SELECT region, d AS date, CAST(round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_kwh,
              round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS t
       FROM clean GROUP BY region, d)
SELECT region, date, total_kwh,
  CAST(sum(t) OVER (PARTITION BY region ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_kwh
FROM rd
