SELECT "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh, ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at,
  9.0 - 9.0 * cos(2 * pi() / 365.0 * (dayofyear("timestamp") - 1 - 15)) AS normal_temperature_c
FROM readings
