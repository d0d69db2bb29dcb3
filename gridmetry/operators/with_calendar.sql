SELECT "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh, ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at,
  CAST(hour("timestamp") AS INTEGER) AS hour,
  CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day_of_week,
  CAST(month("timestamp") AS INTEGER) AS month,
  CAST("timestamp" AS DATE) AS date,
  CASE WHEN dayofweek("timestamp") IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM readings
