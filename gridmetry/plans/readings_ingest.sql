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
)
SELECT "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh, ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at, CAST("timestamp" AS DATE) AS date FROM landed
