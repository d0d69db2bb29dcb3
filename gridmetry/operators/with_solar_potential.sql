SELECT "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh, ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at,
  CASE WHEN hour("timestamp") BETWEEN 6 AND 18 THEN
    greatest(0.0, 1.8 * sin(pi() * (hour("timestamp") - 6) / 12.0)
                  * (0.5 + 0.5 * cos(2 * pi() / 365.0 * (dayofyear("timestamp") - 1 - 172))))
  ELSE 0.0 END AS solar_potential_kwh
FROM readings
