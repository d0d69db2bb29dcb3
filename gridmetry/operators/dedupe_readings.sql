WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) AS rn
    FROM readings) WHERE rn = 1
)
SELECT "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh, ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at FROM latest
