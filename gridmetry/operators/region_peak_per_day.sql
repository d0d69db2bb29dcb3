WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
),
g AS (SELECT d AS date, region, h AS hour, CAST(round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS region_load_kwh
      FROM clean GROUP BY d, region, h)
SELECT date, region, hour, region_load_kwh FROM (
  SELECT *, row_number() OVER (PARTITION BY date, region ORDER BY region_load_kwh DESC NULLS LAST, hour) AS rn
  FROM g) WHERE rn = 1
