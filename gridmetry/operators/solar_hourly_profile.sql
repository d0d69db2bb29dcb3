WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
)
SELECT region, h AS hour, CASE WHEN count(solar_generation_kwh) > 0 THEN CAST(sign(sum(CAST(CAST(solar_generation_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT))) * ((2 * abs(sum(CAST(CAST(solar_generation_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT))) + (count(solar_generation_kwh) * 1)) // (2 * (count(solar_generation_kwh) * 1))) AS DOUBLE) / 10000 END AS avg_solar_kwh
FROM clean GROUP BY region, h
