WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
),
grid AS (SELECT d AS date, h AS hour, CAST(round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_grid_load_kwh FROM clean GROUP BY d, h),
peak AS (
  SELECT date, hour, total_grid_load_kwh FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY total_grid_load_kwh DESC NULLS LAST, hour) AS rn
    FROM grid) WHERE rn = 1)
SELECT date, hour, total_grid_load_kwh FROM peak
