SELECT "timestamp", meter_id, region, consumption_kwh, solar_generation_kwh, ev_charging_kwh, voltage_v, temperature_c, fault_flag, received_at FROM readings WHERE fault_flag = 0
