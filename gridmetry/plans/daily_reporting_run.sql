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
clean AS (SELECT *, CAST("timestamp" AS DATE) AS d, CAST(hour("timestamp") AS INTEGER) AS h FROM landed WHERE fault_flag = 0),
grid AS (SELECT d AS date, h AS hour, CAST(round(sum(CAST(consumption_kwh AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_grid_load_kwh FROM clean GROUP BY d, h)
SELECT date, hour, total_grid_load_kwh FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY total_grid_load_kwh DESC NULLS LAST, hour) AS rn FROM grid)
WHERE rn = 1
