WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
),
hl AS (SELECT d AS date, region, h, sum(CAST(CAST(consumption_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT)) AS u FROM clean GROUP BY d, region, h),
g AS (SELECT date, region, count(u) AS hp, sum(u) AS s, max(u) AS p FROM hl GROUP BY date, region)
SELECT date, region, CAST(hp AS INTEGER) AS hours_present, CAST(p AS DOUBLE) / 10000 AS peak_load_kwh,
  CASE WHEN p IS NULL OR p = 0 THEN NULL
       ELSE CAST((2 * s * 10000 + hp * p) // (2 * hp * p) AS DOUBLE) / 10000 END AS load_factor
FROM g
