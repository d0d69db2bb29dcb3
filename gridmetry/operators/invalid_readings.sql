SELECT * FROM (
  SELECT "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh, ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at,
    concat_ws(',',
      CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
      CASE WHEN meter_id IS NULL THEN 'meter_id' END,
      CASE WHEN region IS NULL THEN 'region' END,
      CASE WHEN consumption_kwh IS NULL THEN 'consumption_kwh' END,
      CASE WHEN solar_generation_kwh IS NULL THEN 'solar_generation_kwh' END,
      CASE WHEN ev_charging_kwh IS NULL THEN 'ev_charging_kwh' END,
      CASE WHEN voltage_v IS NULL THEN 'voltage_v' END,
      CASE WHEN temperature_c IS NULL THEN 'temperature_c' END,
      CASE WHEN fault_flag IS NULL THEN 'fault_flag' END,
      CASE WHEN fault_flag IS NOT NULL AND fault_flag NOT IN (0, 1) THEN 'unknown_fault_flag' END
    ) AS reason
  FROM readings)
WHERE reason <> ''
