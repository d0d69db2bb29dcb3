WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
)
SELECT d AS date, region, count(*) AS rows,
  CAST(sum(CAST(CAST(consumption_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT)) AS DOUBLE) / 10000 AS raw_kwh,
  sum(consumption_kwh / (1 + 0.02 * greatest(0.0, 10.0 - temperature_c) + 0.015 * greatest(0.0, temperature_c - 24.0))) AS normalised_kwh
FROM clean WHERE consumption_kwh IS NOT NULL AND temperature_c IS NOT NULL
GROUP BY d, region
