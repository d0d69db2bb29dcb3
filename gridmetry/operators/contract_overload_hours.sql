WITH latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
good AS (
  SELECT meter_id, "timestamp", region,
    CAST(consumption_kwh AS DECIMAL(18,6)) + CAST(ev_charging_kwh AS DECIMAL(18,6)) AS load
  FROM latest WHERE fault_flag = 0),
contracts AS (SELECT DISTINCT meter_id, updated_at, contract_kw FROM meters)
SELECT g.meter_id, g."timestamp", g.region, CAST(load AS DOUBLE) AS load_kw, contract_kw,
  CAST(load - CAST(contract_kw AS DECIMAL(18,6)) AS DOUBLE) AS excess_kw
FROM good g ASOF JOIN contracts c ON g.meter_id = c.meter_id AND g."timestamp" >= c.updated_at
WHERE load > CAST(contract_kw AS DECIMAL(18,6))
