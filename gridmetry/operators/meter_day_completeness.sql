WITH days AS (
  SELECT CAST(unnest(generate_series(min("timestamp")::DATE, max("timestamp")::DATE, INTERVAL 1 DAY)) AS DATE) AS date
  FROM readings),
registered AS (
  SELECT d.date, m.meter_id, m.region FROM days d JOIN meters m ON m.updated_at <= d.date::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY d.date, m.meter_id ORDER BY m.updated_at DESC) = 1),
complete AS (
  SELECT meter_id, "timestamp"::DATE AS date FROM readings
  GROUP BY ALL HAVING count(DISTINCT hour("timestamp")) = 24)
SELECT g.region, r.date, count(*) AS registered_meters, count(c.meter_id) AS complete_meters,
  count(c.meter_id) / count(*) AS complete_share
FROM registered r
LEFT JOIN grid_regions g ON lower(nfc_normalize(trim(r.region))) = lower(nfc_normalize(trim(g.region)))
LEFT JOIN complete c ON c.meter_id = r.meter_id AND c.date = r.date
GROUP BY g.region, r.date
