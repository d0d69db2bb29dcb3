WITH v AS (SELECT DISTINCT meter_id, updated_at, has_solar, has_ev, contract_kw FROM meters),
r AS (SELECT *, row_number() OVER () AS rid FROM readings),
m AS (
  SELECT r.rid, v.has_solar, v.has_ev, v.contract_kw,
         row_number() OVER (PARTITION BY r.rid ORDER BY v.updated_at DESC) AS rn
  FROM r JOIN v ON r.meter_id = v.meter_id AND v.updated_at <= r."timestamp")
SELECT r."timestamp", r.meter_id, r.region, r.consumption_kwh, r.solar_generation_kwh, r.ev_charging_kwh,
  r.voltage_v, r.temperature_c, r.fault_flag, r.received_at, m.has_solar, m.has_ev, m.contract_kw
FROM r LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON r.rid = m.rid
