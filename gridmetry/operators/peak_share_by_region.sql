WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
),
reg AS (SELECT d AS date, h AS hour, region, sum(CAST(CAST(consumption_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT)) AS u FROM clean GROUP BY d, h, region),
regc AS (SELECT date, hour, region, CAST(sign(u) * ((2 * abs(u) + 100) // 200) AS HUGEINT) AS cents FROM reg),
grid AS (SELECT d AS date, h AS hour, sum(CAST(CAST(consumption_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT)) AS u FROM clean GROUP BY d, h),
gridc AS (SELECT date, hour, CAST(sign(u) * ((2 * abs(u) + 100) // 200) AS HUGEINT) AS grid_cents FROM grid),
peak AS (SELECT date, hour, grid_cents FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY grid_cents DESC NULLS LAST, hour) AS rn FROM gridc) WHERE rn = 1)
SELECT r.date, r.hour, r.region, CAST(r.cents AS DOUBLE) / 100 AS region_load_kwh,
  CASE WHEN p.grid_cents IS NULL OR p.grid_cents = 0 OR r.cents IS NULL THEN NULL
       ELSE CAST((2 * r.cents * 10000 + p.grid_cents) // (2 * p.grid_cents) AS DOUBLE) / 10000 END AS share_of_peak
FROM regc r JOIN peak p ON r.date = p.date AND r.hour = p.hour
