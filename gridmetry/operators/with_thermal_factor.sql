SELECT "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh, ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at,
  CASE WHEN temperature_c IS NOT NULL THEN
    1 + 0.02 * greatest(0.0, 10.0 - temperature_c) + 0.015 * greatest(0.0, temperature_c - 24.0) END AS thermal_factor
FROM readings
