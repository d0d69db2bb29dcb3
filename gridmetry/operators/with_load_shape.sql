SELECT "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh, ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at,
  least(1.0, 0.25 + 0.55 * exp(-pow(hour("timestamp") - 19, 2) / 12.5)
                  + 0.35 * exp(-pow(hour("timestamp") - 8, 2) / 8.0)) AS load_shape,
  CASE WHEN dayofweek("timestamp") IN (0, 6) THEN 0.85 ELSE 1.0 END AS weekend_factor
FROM readings
