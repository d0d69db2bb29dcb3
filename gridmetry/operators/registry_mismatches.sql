WITH latest AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at DESC) = 1),
records AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY meter_id ORDER BY updated_at) AS valid_to
  FROM (SELECT DISTINCT meter_id, updated_at, has_solar, has_ev FROM meters)),
seen AS (
  SELECT m.meter_id, m.updated_at AS valid_from, m.has_solar, m.has_ev, count(DISTINCT CAST(r."timestamp" AS DATE)) AS days,
    CAST(coalesce(sum(CAST(r.solar_generation_kwh AS DECIMAL(18,4))), 0) AS DOUBLE) AS solar,
    CAST(coalesce(sum(CAST(r.ev_charging_kwh AS DECIMAL(18,4))), 0) AS DOUBLE) AS ev
  FROM latest r JOIN records m ON r.meter_id = m.meter_id AND m.updated_at <= r."timestamp"
    AND (m.valid_to IS NULL OR r."timestamp" < m.valid_to)
  WHERE r.fault_flag = 0 GROUP BY ALL),
assets AS (
  SELECT meter_id, valid_from, 'solar' AS asset, has_solar AS has, days, solar AS observed_kwh FROM seen
  UNION ALL SELECT meter_id, valid_from, 'ev', has_ev, days, ev FROM seen)
SELECT meter_id, valid_from, asset, CASE WHEN has THEN 'unseen' ELSE 'unregistered' END AS conflict, days, observed_kwh
FROM assets WHERE (NOT has AND observed_kwh > 0) OR (has AND observed_kwh = 0 AND days >= 7)
