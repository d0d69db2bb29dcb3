WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
)
SELECT meter_id, d AS date,
  CAST(sum(CAST(CAST(consumption_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT)) AS DOUBLE) / 10000 AS consumption_kwh,
  CAST(sum(CAST(CAST(solar_generation_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT)) AS DOUBLE) / 10000 AS solar_kwh,
  CAST(sum(CAST(CAST(ev_charging_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT)) AS DOUBLE) / 10000 AS ev_kwh,
  count(*) AS readings
FROM clean GROUP BY meter_id, d
