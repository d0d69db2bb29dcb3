SELECT DISTINCT ON ("timestamp", received_at) "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh,
  ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at
FROM readings WHERE meter_id = 'ARD-0000000'
