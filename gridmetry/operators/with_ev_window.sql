SELECT "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh, ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at,
  CASE WHEN hour("timestamp") IN (18, 19, 20, 21, 22, 23, 0, 1) THEN 1 ELSE 0 END AS in_ev_window
FROM readings
