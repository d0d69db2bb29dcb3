WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) AS rn
    FROM readings) WHERE rn = 1
),
landed AS (
  SELECT * FROM latest
  WHERE "timestamp" IS NOT NULL AND meter_id IS NOT NULL AND region IS NOT NULL
    AND consumption_kwh IS NOT NULL AND solar_generation_kwh IS NOT NULL
    AND ev_charging_kwh IS NOT NULL AND voltage_v IS NOT NULL
    AND temperature_c IS NOT NULL AND fault_flag IN (0, 1)
),
clean AS (SELECT *, CAST("timestamp" AS DATE) AS d FROM landed WHERE fault_flag = 0),
rd AS (SELECT d AS date, region, round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS t FROM clean GROUP BY d, region),
totals AS (SELECT date, CAST(sum(t) AS DOUBLE) AS total_consumption_kwh FROM rd GROUP BY date)
SELECT date, total_consumption_kwh,
  avg(total_consumption_kwh) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d
FROM totals
