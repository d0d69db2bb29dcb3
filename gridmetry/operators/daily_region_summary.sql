WITH clean AS (
  SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h
  FROM readings WHERE fault_flag = 0
)
SELECT d AS date, region,
  CAST(round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_consumption_kwh,
  CASE WHEN count(consumption_kwh) > 0 THEN CAST(sign(sum(CAST(CAST(consumption_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT))) * ((2 * abs(sum(CAST(CAST(consumption_kwh AS DECIMAL(18,4)) * 10000 AS HUGEINT))) + (count(consumption_kwh) * 1)) // (2 * (count(consumption_kwh) * 1))) AS DOUBLE) / 10000 END AS avg_consumption_kwh,
  max(consumption_kwh) AS peak_meter_consumption_kwh,
  CAST(round(sum(CAST(solar_generation_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_solar_kwh,
  CAST(round(sum(CAST(ev_charging_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_ev_kwh,
  CASE WHEN count(temperature_c) > 0 THEN CAST(sign(sum(CAST(CAST(temperature_c AS DECIMAL(18,4)) * 10000 AS HUGEINT))) * ((2 * abs(sum(CAST(CAST(temperature_c AS DECIMAL(18,4)) * 10000 AS HUGEINT))) + (count(temperature_c) * 100)) // (2 * (count(temperature_c) * 100))) AS DOUBLE) / 100 END AS avg_temperature_c
FROM clean GROUP BY d, region
